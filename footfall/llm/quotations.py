"""Chat transcripts from threads whose messages quote each other, with built-in functions only.

Lines that start with ``>`` are quotations, nested as deeply as they have marks. Their lines and sentences
are normalised and hashed, and joined to the message of the same conversation that first wrote them. That
tells which message each one answers. Transcripts then follow the replies and leave the quotations out.
Only hashes are shuffled for the linking, and no conversation is ever gathered whole.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.frames import let
from footfall.llm.reply_order import depth_first_positions
from footfall.operators.lookup import aggregate_for_skew_join, with_group_aggregates
from footfall.operators.ordering import with_exclusive_prefix_sum
from footfall.storage.scratch import checkpoint

_QUOTE_MARKS = r"^[ \t]{0,3}(?:>[ \t]*+)++"
_CODE_FENCE = r"\n(?= {0,3}```)"
# How mail programs announce a quotation in English, German, French and Spanish.
_ATTRIBUTION = r"(?iu)\b(?:wrote|writes|said|schrieb\b.{0,80}|a écrit|escribió) ?:\s*$"
_SENTENCE_END = r"(?<=[.!?])\s"
# A shorter passage, such as "Yes.", tells nothing once several earlier messages have written it.
_MIN_PASSAGE_CHARS = 8


def link_quotations(messages: DataFrame) -> DataFrame:
    """``(conv_id, position, depth, turn, role, text, reply_to, linked, quote_depth)`` for each message.

    A message is ``linked`` to the earlier message from which it quotes most at its outermost level, the
    later one on a tie. Any other answers the message before it. ``reply_to`` is that message's turn.
    A line or sentence of under eight letters and digits counts only if just one earlier message wrote it.
    ``position`` counts from 0 in reply order, where each message is followed by the replies to it.
    ``text`` lacks the quoted lines and the line that announces them; fenced code is never a quotation.

    A null text is empty, and null roles stay null. Repeated rows are one message. Messages with a null
    turn come last, and equal turns are ordered by a hash of their content. Rows with a null ``conv_id``
    form one conversation, apart from that with an empty one. Other columns are ignored.
    """
    messages = messages.select(
        "conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text")
    ).select(
        "*",
        F.coalesce(
            F.concat(F.lit("#"), F.col("conv_id").cast("string")), F.lit("")
        ).alias("thread"),
        F.xxhash64(F.to_json(F.struct("turn", "role")), "text").alias("content"),
        F.explode(F.array(_parse_quote_levels(F.col("text")))).alias("lines"),
    )
    identities = checkpoint(messages.select("thread", "turn", "content").distinct())
    order = [F.col("turn").asc_nulls_last(), "content"]
    nodes = checkpoint(
        with_exclusive_prefix_sum(identities, ["thread"], order, F.lit(1), "node")
    )
    replies = checkpoint(
        nodes.join(
            _find_quoted_parents(messages, nodes), ["thread", "node"], "left"
        ).selectExpr(
            "thread",
            "node",
            "content",
            "coalesce(quoted, node - 1) AS parent",
            "quoted IS NOT NULL AS linked",
        )
    )
    # Where every message answers the one before, the order stands as it is.
    branching = aggregate_for_skew_join(replies.filter("parent != node - 1"), "thread")
    in_trees = (
        replies.filter("node > 0")
        .join(branching, "thread", "left_semi")
        .select("thread", "node", "parent")
    )
    placed = (
        replies.join(depth_first_positions(in_trees), ["thread", "node"], "left")
        .join(
            nodes.selectExpr("thread", "node AS parent", "turn AS reply_to"),
            ["thread", "parent"],
            "left",
        )
        .withColumns({name: F.coalesce(name, "node") for name in ("position", "depth")})
    )
    own = messages.withColumns(
        {
            "text": _extract_unquoted_text(F.col("lines")),
            "quote_depth": F.array_max("lines.level"),
        }
    )
    return (
        own.drop("lines")
        .dropDuplicates(["thread", "content"])
        .join(placed, ["thread", "content"])
        .select(
            "conv_id",
            "position",
            "depth",
            "turn",
            "role",
            "text",
            "reply_to",
            "linked",
            "quote_depth",
        )
    )


def format_conversations(messages: DataFrame, part_messages: int = 256) -> DataFrame:
    """``(conv_id, part, n_messages, n_linked, turns, reply_to, text)`` with ``text`` in ChatML.

    It holds the messages of :func:`link_quotations` in reply order; a null role is ``unknown``. A
    conversation of more than ``part_messages`` goes on in further parts, so that every row is bounded.
    """
    rendered = F.concat(
        F.lit("<|im_start|>"),
        F.coalesce("role", F.lit("unknown")),
        F.lit("\n"),
        "text",
        F.lit("<|im_end|>\n"),
    )
    in_order = F.sort_array(
        F.collect_list(F.struct("position", "turn", "reply_to", rendered.alias("text")))
    )
    return (
        link_quotations(messages)
        .groupBy("conv_id", F.floor(F.col("position") / part_messages).alias("part"))
        .agg(
            F.count("*").alias("n_messages"),
            F.count_if("linked").alias("n_linked"),
            in_order.alias("messages"),
        )
        .withColumns(
            {"turns": F.col("messages.turn"), "reply_to": F.col("messages.reply_to")}
        )
        .withColumn("text", F.array_join("messages.text", ""))
        .drop("messages")
    )


def _parse_quote_levels(text: Column) -> Column:
    """Each line as its quotation ``level`` and its ``body`` without the marks."""

    def lines_of(section: Column, number: Column) -> Column:
        def levelled(line: Column) -> Column:
            marks = F.when(
                number % 2 == 0, F.regexp_extract(line, _QUOTE_MARKS, 0)
            ).otherwise("")
            return let(
                marks,
                lambda found: F.struct(
                    (F.length(found) - F.length(F.replace(found, F.lit(">")))).alias(
                        "level"
                    ),
                    F.substring(line, F.length(found) + 1, F.length(line)).alias(
                        "body"
                    ),
                ),
            )

        return F.transform(F.split(section, "\n"), levelled)

    # Every other section is inside a code fence. The added blank line lets a text begin with one.
    return F.flatten(
        F.transform(F.split(F.concat(F.lit("\n"), text), _CODE_FENCE), lines_of)
    )


def _extract_unquoted_text(lines: Column) -> Column:
    def is_own(line: Column, i: Column) -> Column:
        following = F.get(lines, i + 1)
        after_blank = F.get(lines, i + 2)
        next_level = F.when(
            F.trim(following["body"]) == "",
            F.greatest(following["level"], after_blank["level"]),
        )
        announces = (F.coalesce(next_level, following["level"], F.lit(0)) > 0) & line[
            "body"
        ].rlike(_ATTRIBUTION)
        return (line["level"] == 0) & ~announces

    return F.btrim(F.array_join(F.filter(lines, is_own)["body"], "\n"), F.lit("\r\n"))


def _split_passages(lines: Column) -> Column:
    """``(level, passage)`` for each line, and for each sentence, since quoting often wraps lines anew."""

    def at_level(level: Column) -> Column:
        def passages(bodies: Column) -> Column:
            pieces = F.concat(bodies, F.split(F.array_join(bodies, " "), _SENTENCE_END))
            normalised = F.transform(
                pieces,
                lambda piece: F.lower(F.regexp_replace(piece, r"[^\p{L}\p{N}]+", "")),
            )
            telling = F.filter(F.array_distinct(normalised), lambda piece: piece != "")
            return F.transform(
                telling,
                lambda piece: F.struct(level.alias("level"), piece.alias("passage")),
            )

        return let(
            F.filter(lines, lambda line: line["level"] == level)["body"], passages
        )

    return F.flatten(F.transform(F.array_distinct(lines["level"]), at_level))


def _find_quoted_parents(messages: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(thread, node, quoted)`` for each message that quotes an earlier one."""
    hashed = F.transform(
        _split_passages(F.col("lines")),
        lambda found: F.struct(
            found["level"].alias("level"),
            F.xxhash64("thread", found["passage"]).alias("passage"),
            F.length(found["passage"]).alias("chars"),
        ),
    )
    passages = checkpoint(
        messages.select("thread", "content", hashed.alias("passages"))
        .dropDuplicates(["thread", "content"])
        .join(nodes, ["thread", "content"])
        .select("thread", "node", "passages")
    ).select("thread", "node", F.inline("passages"))
    written = passages.filter("level = 0")
    first = F.min("node").alias("quoted")
    short = with_group_aggregates(
        written.filter(F.col("chars") < _MIN_PASSAGE_CHARS), "passage", first
    )
    repeats = short.filter("node > quoted").selectExpr("passage", "node AS repeated")
    originals = aggregate_for_skew_join(
        written.unionByName(repeats, True),
        "passage",
        first,
        F.min("repeated").alias("repeated"),
    )
    return (
        passages.filter("level > 0")
        .join(originals.hint("merge"), "passage")
        .filter("quoted < node AND (repeated IS NULL OR repeated >= node)")
        .groupBy("thread", "node", "level", "quoted")
        .agg(F.sum("chars").alias("chars"))
        .groupBy("thread", "node")
        .agg(
            F.max(F.struct(-F.col("level"), "chars", "quoted"))["quoted"].alias(
                "quoted"
            )
        )
    )
