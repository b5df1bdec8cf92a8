"""Candidate span generation and feature extraction for PII detection.

Generators are tuned for recall and may overlap; the classifier in ``pii_model`` filters their output.
Lookbehinds and possessive quantifiers keep every pattern's running time linear in the text length.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.llm.frames import let
from footfall.llm.spans import match_spans

_CONTEXT_CHARS = 32

# PII kinds in tie-breaking order, each with the context keywords that typically precede it.
CUES = {
    "email": "e-?mail|mail|contact|write|reach|courriel|correo",
    "ip": "ip|ipv6|address|host|server|client",
    "card": "card|visa|mastercard|amex|payment|paid|carte|karte|tarjeta",
    "phone": "phone|telephone|tel|call|mobile|cell|fax|contact|reach|telefon|téléphone|teléfono",
    "ssn": "ssn|social security|tax id",
    "iban": "iban|account|bank|konto|compte|cuenta",
    "birthdate": "born|birth|birthday|dob|geboren|née?|nacid[oa]",
    "secret": "password|passwd|pwd|passphrase|secret|token|key|apikey|bearer|passwort|contraseña",
}
KINDS = tuple(CUES)
# Keywords that typically precede a non-PII number or code.
_NEGATIVE_CUES = "order|invoice|isbn|sku|part|serial|tracking|ref|ticket|version|build|commit|sha[0-9]*|md5|checksum|total"
# Access key prefixes used by well-known services.
_KEY_PREFIX = "^(?:AKIA|ASIA|AIza|gh[opsu]_|glpat-|sk[-_]|xox[abp]-|eyJ)"

_AT = r"(?: ?[\[({<] ?(?i:at) ?[\])}>] ?| (?i:at) | ?@ ?)"
_DOT = r"(?: ?[\[({<] ?(?i:dot|\.) ?[\])}>] ?| (?i:dot) |\.)"
_LETTER = r"[\p{L}0-9_%+-]"
_NAME = rf"{_LETTER}{{1,64}}+"
_OPEN = "(?<![0-9A-Za-z])"
_CLOSE = "(?![0-9A-Za-z])"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card(value: Column) -> Column:
    """Check whether ``value`` has 12 to 19 digits that pass the Luhn check."""

    def passes_luhn(digits: Column) -> Column:
        def luhn_term(position: Column) -> Column:
            digit = (F.ascii(digits.substr(-position, F.lit(1))) - ord("0")) * (
                2 - position % 2
            )
            return F.when(digit > 9, digit - 9).otherwise(digit)

        checksum = F.aggregate(
            F.sequence(F.lit(1), F.length(digits)),
            F.lit(0),
            lambda acc, i: acc + luhn_term(i),
        )
        return F.when(F.length(digits).between(12, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(value), passes_luhn)


def _is_phone(value: Column) -> Column:
    return _extract_digits(value).rlike("^[0-9]{9,15}$")


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from ``pattern`` in texts that match ``gate``, a cheaper prefilter regex.

    A match that satisfies ``certain`` is treated as PII on format alone, regardless of the model's score.
    """

    kind: str
    gate: str
    pattern: str
    certain: Callable[[Column], Column] = lambda value: F.lit(False)


_DIGIT = "[0-9]"
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    CandidateGenerator(
        "ip", _DIGIT, r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ipv4_address
    ),
    CandidateGenerator("card", _DIGIT, r"[0-9](?:[ -]?[0-9])++", _is_card),
    CandidateGenerator("phone", _DIGIT, r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
    CandidateGenerator(
        "email",
        r"[@\[({<]| (?i:dot |at [\w-]{1,63}+\.\w)",
        rf"(?<!{_LETTER}){_NAME}(?:{_DOT}{_NAME}){{0,3}}{_AT}{_NAME}(?:{_DOT}{_NAME}){{1,6}}+"
        # Avoid matching "me at jo.doe" in "write to me at jo.doe at host.org".
        rf"(?!{_AT}{_NAME}{_DOT}{_NAME})",
    ),
    CandidateGenerator(
        "ip", _DIGIT, rf"{_OPEN}[0-9]{{1,3}}+(?:{_DOT}[0-9]{{1,3}}+){{3}}{_CLOSE}"
    ),
    CandidateGenerator(
        "ip",
        _DIGIT,
        rf"{_OPEN}(?:[0-9A-Fa-f]{{1,4}}+::?+){{1,7}}+[0-9A-Fa-f]{{1,4}}+{_CLOSE}",
    ),
    CandidateGenerator(
        "card",
        _DIGIT,
        rf"{_OPEN}[0-9]{{4}}([ .-]?)(?:[0-9]{{4}}\1[0-9]{{4}}\1[0-9]{{4}}|[0-9]{{6}}\1[0-9]{{5}}){_CLOSE}",
    ),
    CandidateGenerator(
        "phone",
        _DIGIT,
        rf"{_OPEN}(?:\+?1[ .-]?)?(?:\([0-9]{{3}}\) ?|[0-9]{{3}}[ .-])[0-9]{{3}}[ .-][0-9]{{4}}{_CLOSE}",
    ),
    CandidateGenerator(
        "phone", _DIGIT, rf"{_OPEN}[+(]?[0-9](?:\)?[ ./-]?\(?[0-9]){{6,14}}+{_CLOSE}"
    ),
    CandidateGenerator(
        "ssn", _DIGIT, rf"{_OPEN}[0-9]{{3}}([ -]?)[0-9]{{2}}\1[0-9]{{4}}{_CLOSE}"
    ),
    CandidateGenerator(
        "iban",
        _DIGIT,
        rf"{_OPEN}[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[0-9]{{1,3}})?{_CLOSE}",
    ),
    CandidateGenerator(
        "birthdate",
        _DIGIT,
        rf"{_OPEN}[0-9]{{1,4}}([./-])[0-9]{{1,2}}\1[0-9]{{2,4}}{_CLOSE}",
    ),
    CandidateGenerator(
        "secret",
        "[0-9_]|[A-Z]{4}",
        r"(?<![\w-])(?=[A-Z]{4}|[A-Za-z-]*+[0-9_])[\w-]{16,}+",
    ),
    CandidateGenerator(
        "secret", "[=:]", r"""(?<=[=:]|[=:][ "']|[=:] ["'])[^\s"',;=:]{6,}+"""
    ),
)


def candidates(text: Column) -> Column:
    """Return all candidates in a non-null text as structs of ``kind`` (index into ``KINDS``), ``certain`` and ``span``."""

    def generate_candidates(generator: CandidateGenerator) -> Column:
        return F.transform(
            match_spans(text, generator.pattern, _CONTEXT_CHARS),
            lambda span: F.struct(
                F.lit(KINDS.index(generator.kind)).alias("kind"),
                generator.certain(span["value"]).alias("certain"),
                span.alias("span"),
            ),
        )

    def generate_with_prefilter(prefilter: str) -> Column:
        matches = F.concat(
            *(
                generate_candidates(generator)
                for generator in CANDIDATE_GENERATORS
                if generator.gate == prefilter
            )
        )
        return F.when(text.rlike(prefilter), matches).otherwise(F.array())

    return F.concat(
        *map(
            generate_with_prefilter,
            dict.fromkeys(generator.gate for generator in CANDIDATE_GENERATORS),
        )
    )


def build_candidate_features(candidate: Column) -> Column:
    """Build a numeric feature array from the candidate's format and surrounding context."""
    kind, span = candidate["kind"], candidate["span"]
    value = span["value"]
    before = span["before"]
    after = span["after"]

    def preceded_by(keywords: str) -> Column:
        return before.rlike(rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})")

    def count_chars(char_class: str) -> Column:
        return F.length(F.regexp_replace(value, f"[^{char_class}]+", ""))

    has_cue = F.coalesce(
        *(
            F.when(kind == index, preceded_by(keywords))
            for index, keywords in enumerate(CUES.values())
        )
    )
    format_features = [
        *(kind == index for index in range(len(KINDS))),
        candidate["certain"],
        F.length(value),
        *map(count_chars, ("0-9", "a-z", "A-Z", " ", ".", r"\-", ":", "/", r"@(\[{<")),
        F.ascii(value),
        F.length(F.regexp_extract(value, "[0-9]+", 0)),
        F.length(F.regexp_extract(F.reverse(value), "^[0-9]*", 0)),
        value.rlike(_KEY_PREFIX),
        value.rlike(r"(?i)\W(?:com|org|net|edu|gov|io|uk|de|fr|es)$"),
        value.rlike(
            r"^[3-6][0-9]{3}(?:(?:[ .-]?[0-9]{4}){3}|[ -]?[0-9]{6}[ -]?[0-9]{5})$"
        ),
        value.rlike(r"^(?:\+?1[ .-]?)?\(?[2-9][0-9]{2}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}$"),
    ]
    context_features = [
        has_cue,
        preceded_by(_NEGATIVE_CUES),
        before.rlike("""[=:] ?["']?$"""),
        before.rlike(r"[0-9A-Za-z][./:-]?$") | after.rlike(r"^[./:-]?[0-9A-Za-z]"),
        before.rlike("[0-9] $"),
        after.rlike("^ [0-9]"),
    ]
    return F.array(
        *(feature.cast("double") for feature in format_features + context_features)
    )
