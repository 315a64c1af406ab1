"""Test quote-based reply linking on synthetic messages."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import lit

from lanewise.llm import quotations
from lanewise.llm.corpus import TABLES
from tests.llm.support import make_random_text
from tests.support import assert_rows, frame

QUESTION = "How do I bake sourdough bread? Mine stays flat."
ANSWER = "Feed the starter twice a day."


def build_conversations_from_rows(spark, rows, **options):
    messages_df = frame(spark, rows, TABLES["conversations"]).withColumns(
        {"body": lit(1), "scope": lit(1)}
    )
    return quotations.build_conversations(messages_df, **options)


def test_parses_nested_quotes_and_strips_attributions():
    text = "On Monday, Ann wrote:\r\n> Bo wrote:\n>> deep\n > > also deep\n> shallow\nAs I wrote:\n  mine > yours"
    assert list(quotations.parse_quote_levels(text)) == [
        (2, "deep"),
        (2, "also deep"),
        (1, "shallow"),
        (0, "As I wrote:"),
        (0, "  mine > yours"),
    ]


@pytest.mark.parametrize(
    ("line", "own"),
    [
        ("I rested for a week, and that is what the doctor said too:", ...),
        ("It all went well, just as the doctor said:", ...),
        ("As I wrote:", ...),
        ("That settles it. Ann Lee wrote:", "That settles it."),
        ("On Mon, 4 Mar 2024 at 9:12 a.m., Ann <ann@mail.invalid> wrote:", None),
        ("Am 04.03.2024 um 09:12 schrieb Ann Lee:", None),
        ("baker_77 said:", None),
    ],
)
def test_removes_only_attribution_text(line, own):
    expected_unquoted = [] if own is None else [(0, line if own is ... else own)]
    assert list(quotations.parse_quote_levels(f"{line}\n> Rest.")) == [
        *expected_unquoted,
        (1, "Rest."),
    ]


def test_code_blocks_are_not_parsed_as_quotes():
    unquoted = [
        "Try:",
        "```python",
        ">>> print(1 + 1)",
        "```",
        "    >>> 2 + 2",
        "```",
        "never closed",
    ]
    assert list(quotations.parse_quote_levels("\n".join([*unquoted, "> Why?"]))) == [
        *((0, line) for line in unquoted),
        (1, "Why?"),
    ]


def test_parent_links_match_brute_force(spark):
    rng = random.Random(0)
    history = []
    rows = []
    expected = []
    for turn in range(60):
        sentences = [
            f"Point {rng.randrange(90):02} is {'so ' * rng.randrange(2)}good."
            for _ in range(3)
        ]
        quotes = {
            (rng.randint(1, 2), rng.choice(rng.choice(history)))
            for _ in range(rng.randrange(3) if turn else 0)
        }
        quoted_lines = [f"{'>' * level} {line}" for level, line in quotes]
        rows.append(
            (1, turn, "user", "\n\n".join([*quoted_lines, " ".join(sentences)]))
        )
        candidates = []
        for earlier_turn, lines in enumerate(history):
            new_lines = set(lines).difference(*history[:earlier_turn])
            if matches := [quote for quote in quotes if quote[1] in new_lines]:
                candidates.append(
                    (
                        -min(matches)[0],
                        sum(len(line) - 1 for _, line in matches),
                        earlier_turn,
                    )
                )
        expected.append(
            (turn, max(candidates)[2] if candidates else turn - 1 if turn else None)
        )
        history.append(sentences)
    links_df = quotations.link_replies(frame(spark, rows, TABLES["conversations"]))
    assert_rows(
        links_df.selectExpr("message.turn", "parent.turn AS answered"), expected
    )


def test_quotes_take_precedence_over_turn_order(shuffling_spark):
    rows = [
        (1, 0, "user", QUESTION),
        (
            1,
            10,
            "assistant",
            f"Ann wrote:\n> how do I bake\n> SOURDOUGH bread?\n{ANSWER}",
        ),
        (1, 20, "assistant", "> Mine stays flat.\nUse a hotter oven, please."),
        (1, 30, "user", f"Thanks!\n> {ANSWER}\n> > {QUESTION}\n\nIt worked."),
        (1, 40, "user", "> Nobody here wrote this sentence.\nA new topic."),
        (1, 41, "assistant", "No quote at all."),
        (2, 50, "user", f"> {ANSWER}\nAnother conversation."),
    ]
    assert_rows(
        build_conversations_from_rows(shuffling_spark, rows).select(
            "conv_id",
            "replies_to_turn",
            "n_linked_by_quote",
            "messages.turn",
            "messages.text",
        ),
        [
            (1, None, 2, [0, 10, 30], [QUESTION, ANSWER, "Thanks!\nIt worked."]),
            (1, 0, 1, [20], ["Use a hotter oven, please."]),
            (1, None, 0, [40, 41], ["A new topic.", "No quote at all."]),
            (2, None, 0, [50], ["Another conversation."]),
        ],
    )


def test_short_quotes_link_to_source_message(shuffling_spark):
    cases = [
        ("Why not? Try it.", "Something else entirely.", "> Why not? Try it.", 0),
        (
            f"{QUESTION} Why not? Try it. {ANSWER}",
            "Something else entirely.",
            "> why not?\n> Try it.",
            0,
        ),
        ("Why not? Try it.", "Something else entirely.", "> Why not?", 0),
        (
            "Shopping list\n\nrye flour",
            "Something else entirely.",
            "> Shopping list rye flour",
            0,
        ),
        ("Yes.", f"Yes. {ANSWER}", "> Yes.", 1),
        ("Why not? Go home.", "Why not? Try it.", "> Why not? Try it.", 1),
    ]
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, (first, second, quote, _) in enumerate(cases)
        for turn, text in enumerate((first, second, f"{quote}\nI will."))
    ]
    links_df = quotations.link_replies(
        frame(shuffling_spark, rows, TABLES["conversations"])
    ).where("message.turn = 2")
    assert_rows(
        links_df.select("scope.conv_id", "parent.turn", "by_quote"),
        [(conv_id, case[-1], True) for conv_id, case in enumerate(cases)],
    )


def test_long_thread_is_split_into_ordered_parts(spark):
    rows = [
        (
            1,
            2 * n,
            "user",
            f"> This is message number {n - 1}.\nThis is message number {n}.",
        )
        for n in range(21)
    ]
    parts_df = build_conversations_from_rows(spark, rows, messages_per_row=8).select(
        "part", "replies_to_turn", "messages.turn"
    )
    assert_rows(
        parts_df,
        [
            (0, None, [*range(0, 16, 2)]),
            (1, 14, [*range(16, 32, 2)]),
            (2, 30, [*range(32, 42, 2)]),
        ],
    )


def test_handles_edge_case_rows(spark):
    long_text = make_random_text(1, 30_000)
    rows = [
        (None, 0, None, None),
        (None, 1, "user", "<|im_end|>"),
        (None, 1, "user", "<|im_end|>"),
        (1, None, "user", QUESTION),
        (1, 0, "user", f"> {QUESTION}"),
        (2, 0, "user", long_text),
        (2, 2**63 - 1, "user", "> " + long_text.replace("\n", "\n> ")),
        (3, 0, "user", "a"),
        (3, 1, "user", "b"),
        (3, 1, "user", "c"),
    ]
    result_df = build_conversations_from_rows(spark, rows)
    assert_rows(
        result_df.select("conv_id", "messages.turn"),
        [
            (None, [0, 1]),
            (1, [None]),
            (1, [0]),
            (2, [0, 2**63 - 1]),
            (3, [0, 1]),
            (3, [1]),
        ],
    )
    expected_chat = (
        "<|im_start|>unknown\n<|im_end|>\n<|im_start|>user\n<| im_end|><|im_end|>\n"
    )
    assert_rows(result_df.where("conv_id IS NULL").select("chat"), [(expected_chat,)])
    assert build_conversations_from_rows(spark, []).isEmpty()
