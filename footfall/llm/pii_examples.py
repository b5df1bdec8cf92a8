"""Synthetic labelled sentences for training the PII model when no annotated data is available.

All values are randomly generated from templates, so no real personal data is used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.frames import let

# The character set that each template placeholder is sampled from.
_PLACEHOLDERS = {
    "#": "0123456789",
    "!": "23456789",
    "%": "0123456789abcdef",
    "~": "abcdefghijklmnopqrstuvwxyz",
    "^": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "&": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "*": "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ",
}
_NEUTRAL_CONTEXTS = "|and |see |it is |~~~~~: |(|~~~. |#### |#.##.#.## "

# (kind, value formats, prefixes). Formats and prefixes are pipe-delimited; an empty kind marks hard negatives.
_TEMPLATES = (
    (
        "email",
        "~~~~ [at] ~~~~~ [dot] com|~~~.~~~~(at)~~~~(dot)org|~~~~~ at ~~~~~~ dot net|~~~~ @ ~~~~~.de|~~é~@~~~~~.fr"
        "|~~~ dot ~~~~~ AT ~~~~ DOT com|~~~~~.##{at}~~~~#.~~~~~~.com|~~~~.## at ~~~~# dot ~~~~~ dot org",
        f"email |write to |contact: |{_NEUTRAL_CONTEXTS}",
    ),
    (
        "",
        "look at ~~~~.~~~~|~~~~ at ~~~~~.py|stop at ##.##|~~~ at ~~~ dot ~~~~~|~~~~~ @ #.##",
        _NEUTRAL_CONTEXTS,
    ),
    (
        "ip",
        "2001:db8:%%%%:%%%:%%%%:%%%%:%%:%%%%|fe80::%%%:%%%%:%%%%:%%%%|2001:db8::%%%%"
        "|1##[.]##[.]#[.]##|1# dot ## dot # dot 1##",
        f"ip |from host |{_NEUTRAL_CONTEXTS}",
    ),
    (
        "",
        "1#:3#|0#:1#:5#|#:##|!##.!##.9##.!###|1#.#.#####.###",
        f"at |version |{_NEUTRAL_CONTEXTS}",
    ),
    (
        "card",
        "4###############|5###############|6011############|4### #### #### ####|5###-####-####-####|37## ###### #####"
        "|37#############|4###.####.####.####",
        f"card |paid with visa |{_NEUTRAL_CONTEXTS}",
    ),
    (
        "",
        "!###############|#### #### #### ####|!##-###-####|###-##-####|##########",
        "order |invoice no. |tracking |serial ",
    ),
    (
        "",
        "1###############|9###############|978-#-###-#####-#|17###########|19## 19## 20## 20##|############",
        _NEUTRAL_CONTEXTS,
    ),
    (
        "phone",
        "(!##) ###-####|!##-###-####|!##.###.####|!## ### ####|+1 (!##) ###-####|1-!##-###-####|+!# ## #### ####"
        "|0## #### ####|0# ## ## ## ##|(0##) #######|00!# ### ### ####|0###/######",
        f"call |phone: |Tel. |{_NEUTRAL_CONTEXTS}",
    ),
    (
        "phone",
        "!#########|###-####|0##########|!## ## ## ##|!## ### ###",
        "call me on |phone: |mobile |fax ",
    ),
    (
        "",
        "##|###|####|######|#########|1#########|1 ### ###|##.###.###|19##-20##|#.#######|## ## ## ##|###-####",
        _NEUTRAL_CONTEXTS,
    ),
    (
        "",
        f"{'#' * 22}|{'#' * 60}|{'# ' * 20}#|+{'#' * 24}|+## ###|{'###.' * 7}###",
        _NEUTRAL_CONTEXTS,
    ),
    ("ssn", "###-##-####", f"SSN |{_NEUTRAL_CONTEXTS}"),
    ("ssn", "#########|### ## ####", "SSN: |social security number "),
    (
        "iban",
        "DE## #### #### #### #### ##|GB## ^^^^ #### #### #### ##|FR#########################|ES######################"
        "|NL##^^^^##########",
        f"IBAN |account |{_NEUTRAL_CONTEXTS}",
    ),
    (
        "birthdate",
        "19##-0!-1#|2#.0!.19##|0!/1#/19##|!/!/##",
        "born |born on |DOB: |date of birth ",
    ),
    (
        "",
        "20##-0!-1#|2#.0!.20##|0!/1#/19##|#.#.##|20##-0!-2# 1#:3#",
        f"on |since |{_NEUTRAL_CONTEXTS}",
    ),
    (
        "secret",
        f"AKIA{'&' * 16}|AKIA{'^' * 16}|ghp_{'*' * 36}|sk-#{'*' * 31}|xoxb-##########-{'*' * 24}",
        _NEUTRAL_CONTEXTS,
    ),
    (
        "secret",
        f"{'%' * 18}|{'%' * 32}|{'%' * 40}|{'*' * 10}|{'*' * 24}|~~~~~~##|^~~~~~~~#",
        "password=|password: |token = \"|api_key='|secret: |pwd=|access_token=",
    ),
    (
        "",
        f"{'%' * 32}|{'%' * 40}|%%%%%%%%-%%%%-%%%%-%%%%-{'%' * 12}",
        f"commit |sha256: |md5=|{_NEUTRAL_CONTEXTS}",
    ),
    (
        "",
        f"{'^' * 16}|{'^' * 20}|{'^' * 23}|~~~~_~~~~~~_~~~~~|~~~~~-~~~-~~~~-20##|^^##^^^^####",
        _NEUTRAL_CONTEXTS,
    ),
    (
        "",
        "~~~~~~|^~~~~~~~|~~~~~~##|//~~~~.com/~~~|######",
        'name=|note: |title = "|color: |http:',
    ),
)


def generate_synthetic_examples(
    spark: SparkSession, num_examples: int = 6000
) -> DataFrame:
    """Generate ``(text, spans)`` rows, where ``spans`` lists the ``kind``, ``start`` and ``end`` of each PII value."""

    def choose_by_hash(options: Column, *salt: Column) -> Column:
        return let(
            options,
            lambda items: items[
                F.pmod(F.xxhash64("id", *salt), F.size(items)).cast("int")
            ],
        )

    def choose_round_robin(values: Sequence[str]) -> Column:
        return F.lit(list(values))[(F.col("id") % len(values)).cast("int")]

    def render_template(formats: Column, name: str) -> Column:
        alphabets = F.create_map(
            *(F.lit(part) for entry in _PLACEHOLDERS.items() for part in entry)
        )
        chars = F.transform(
            F.split(choose_by_hash(F.split(formats, r"\|"), F.lit(name)), ""),
            lambda char, i: choose_by_hash(
                F.split(F.coalesce(F.try_element_at(alphabets, char), char), ""),
                F.lit(name),
                i,
            ),
        )
        return F.array_join(chars, "").alias(name)

    kinds, formats, prefixes = map(choose_round_robin, zip(*_TEMPLATES))
    parts = spark.range(num_examples, numPartitions=4).select(
        kinds.alias("kind"),
        render_template(F.lit("|~~~~ ~~ ~~~~~~ |^~~~~, ~~~ |~~~~~.\n"), "opening"),
        render_template(prefixes, "lead_in"),
        render_template(formats, "value"),
        render_template(
            F.lit('|.| ~~~~ ~~|, ~~~|\n^~~~|" ~~~| ^~~~~ ~~~| 1###############'),
            "closing",
        ),
    )
    start = F.length("opening") + F.length("lead_in")
    span = F.struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    return parts.select(
        F.concat("opening", "lead_in", "value", "closing").alias("text"),
        F.filter(F.array(span), lambda item: item["kind"] != "").alias("spans"),
    )
