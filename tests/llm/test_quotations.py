"""Tests for quotation linking on synthetic chat turns."""

import random

from footfall.llm.quotations import format_conversations, link_quotations
from tests.llm.support import (
    assert_no_python_udfs,
    make_unique_words,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

SCHEMA = "conv_id long, turn long, role string, text string"


def test_links_replies_to_quoted_messages(spark):
    code_block = "```\n>>> Which oven is best?\n```"
    texts = [
        "Which oven is best? I bake bread\nevery day.",
        "A stone oven, surely.",
        "On Monday, Sam wrote:\n\n> i BAKE bread every\n> day!\nHow much of it?",
        "> > Which oven is best?\n>A stone oven, surely.\n\nToo heavy.\n> Said by nobody here.\nAnd dear.",
        code_block,
        "> Written only later on.",
        "Written only later on.",
    ]
    rows = [(1, 10 * n, "user", text) for n, text in enumerate(texts)]
    rows += [(2, 0, "user", "> A stone oven, surely.\nNo.")]
    linked_df = link_quotations(table(spark, SCHEMA, rows))
    assert_no_python_udfs(linked_df)
    assert_rows_equal(
        linked_df.drop("role"),
        [
            (1, 0, 0, 0, texts[0], None, False, 0),
            (1, 1, 1, 10, texts[1], 0, False, 0),
            (1, 2, 2, 30, "Too heavy.\nAnd dear.", 10, True, 2),
            (1, 3, 3, 40, code_block, 30, False, 0),
            (1, 4, 4, 50, "", 40, False, 1),
            (1, 5, 5, 60, texts[6], 50, False, 0),
            (1, 6, 1, 20, "How much of it?", 0, True, 1),
            (2, 0, 0, 0, "No.", None, False, 1),
        ],
    )


def test_links_short_quotation_only_when_source_is_unambiguous(spark):
    # These chat turns are synthetic test data.
    turns = [
        ("Why not?", None, False),
        ("好的。", 0, False),
        ("A stone oven, surely.", 1, False),
        ("> Why not?\nToo heavy.", 0, True),
        ("> > A stone oven, surely.\n> 好的。\nAgreed.", 1, True),
        ("> Why not?\nWhy not!", 0, True),
        ("Buy the bread instead.", 5, False),
        ("> Why not?\n>\nWho asked?", 6, False),
    ]
    linked_df = link_quotations(
        table(spark, SCHEMA, [(1, n, "user", turn[0]) for n, turn in enumerate(turns)])
    )
    assert_no_python_udfs(linked_df)
    assert_rows_equal(
        linked_df.select("turn", "reply_to", "linked"),
        [(n, *turn[1:]) for n, turn in enumerate(turns)],
    )


def test_splits_large_thread_into_bounded_parts_in_depth_first_order(spark, many_tasks):
    rng, n_messages = random.Random(0), 600
    parents = {n: rng.randrange(max(n - 6, 0), n) for n in range(1, n_messages)}
    lines = [" ".join(make_unique_words(n, 5)) for n in range(n_messages)]
    rows = [
        (7, n, "user", f"> {lines[parents[n]]}\n{lines[n]}" if n else lines[n])
        for n in range(n_messages)
    ]
    expected_order, stack = [], [0]
    while stack:
        expected_order.append(stack.pop())
        stack += [n for n in reversed(parents) if parents[n] == expected_order[-1]]
    parts = sorted(format_conversations(table(spark, SCHEMA, rows)).collect())
    assert [part.n_messages for part in parts] == [256, 256, 88]
    assert [turn for part in parts for turn in part.turns] == expected_order
    assert [turn for part in parts for turn in part.reply_to] == list(
        map(parents.get, expected_order)
    )


def test_transcripts_handle_nulls_duplicates_and_tied_turns(spark):
    long_text = "word\n" * 30_000 + "end"
    rows = [
        (1, None, None, "last"),
        (1, 0, "user", None),
        (1, 0, "user", None),
        (None, 0, "user", long_text),
    ]
    rows += [(2, 0, "a", "tie"), (2, 0, "b", "tie")]
    transcripts_df = format_conversations(
        with_conflicting_columns(table(spark, SCHEMA, rows))
    )
    text_by_conv_id = dict(transcripts_df.select("conv_id", "text").collect())
    assert (
        text_by_conv_id[1]
        == "<|im_start|>user\n<|im_end|>\n<|im_start|>unknown\nlast<|im_end|>\n"
    )
    assert text_by_conv_id[None] == f"<|im_start|>user\n{long_text}<|im_end|>\n"
    assert text_by_conv_id[2].count("tie") == 2


def test_null_and_empty_conversation_ids_are_distinct(spark):
    rows = [
        (conv_id, turn, "user", f"Message {turn}.")
        for conv_id in (None, "")
        for turn in (0, 1)
    ]
    transcripts_df = format_conversations(
        table(spark, "conv_id string, turn long, role string, text string", rows)
    )
    assert dict(transcripts_df.select("conv_id", "turns").collect()) == {
        None: [0, 1],
        "": [0, 1],
    }


def test_empty_input_returns_no_transcripts(spark):
    assert_rows_equal(format_conversations(table(spark, SCHEMA, [])), [])
