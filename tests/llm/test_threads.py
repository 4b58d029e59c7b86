"""Tests for conversation threading. All messages are synthetic."""

from collections import defaultdict
from random import Random

import pytest

from tallyhawk.llm.queries import reply_ordered_chats
from tallyhawk.llm.quotes import parse_message, split_quotes
from tallyhawk.llm.threads import build_chats, format_chats, link_replies
from tallyhawk.llm.tree_order import depth_first_positions
from tallyhawk.sources.frames import create_small_df
from tests.helpers import large_data_strategies, read_table, values
from tests.llm.texts import table, add_conflicting_columns

THREAD = [
    ("ann", "Shall we meet on Friday? I can bring the maps.\nAlso, who has the key?"),
    ("bob", "On Monday, Ann wrote:\n> Shall we meet\n> on FRIDAY?\n\nFriday suits me."),
    ("cyd", "> Also, who has the key?\nI have it."),
    (
        "dan",
        "Bob wrote:\n> Ann wrote:\n> > Shall we meet on Friday? I can bring the maps.\n> Friday suits me.\nSame.",
    ),
    ("ann", "Thanks!\n-----Original Message-----\nI have it."),
    ("eve", "> Words that nobody said.\nWho said that?"),
]


def test_split_quotes_parses_depth_and_drops_attributions():
    quoted = "Shall we meet on Friday? I can bring the maps."
    assert split_quotes(THREAD[3][1]) == [
        (2, quoted),
        (1, "Friday suits me."),
        (0, "Same."),
    ]


@pytest.mark.parametrize(
    ("text", "own"),
    [
        ("a > b\n\nc", None),
        ("This is what she wrote:\nnothing", None),
        ("```\n>>> 1 + 1\n```", None),
        ("> one\r\nyes\r\n>> two\r\nno", "yes\nno"),
        ("> only a quotation", ""),
    ],
)
def test_parse_message_removes_only_quoted_text(text, own):
    assert parse_message(text)[0] == (text if own is None else own)


def test_replies_are_linked_to_quoted_messages(spark, strategy):
    rows = [(1, 10 * turn, role, text) for turn, (role, text) in enumerate(THREAD)]
    other_thread_rows = [
        (2, 0, "fay", "Words that nobody said."),
        (2, 1, "gus", "> I have it.\nWhat?"),
    ]
    replies_df = link_replies(
        add_conflicting_columns(
            table(spark, "conversations", rows[::-1] + other_thread_rows)
        )
    )
    assert values(
        replies_df, "conv_id", "position", "message", "reply_to", "quote_depth", "text"
    ) == [
        (1, 1, 1, None, None, THREAD[0][1]),
        (1, 2, 2, 1, 1, "Friday suits me."),
        (1, 3, 4, 2, 1, "Same."),
        (1, 4, 3, 1, 1, "I have it."),
        (1, 5, 5, 3, 1, "Thanks!"),
        (1, 6, 6, 5, None, "Who said that?"),
        (2, 1, 1, None, None, "Words that nobody said."),
        (2, 2, 2, 1, None, "What?"),
    ]
    assert values(
        format_chats(replies_df.filter("conv_id = 1"), "%s: %.4s|", segment_size=4)
    ) == [
        (1, 0, 4, 3, "0,10,30,20", "ann: Shal|bob: Frid|dan: Same|cyd: I ha|"),
        (1, 1, 2, 1, "40,50", "ann: Than|eve: Who |"),
    ]


@pytest.mark.parametrize("block_size", [3, 4096])
def test_positions_match_dfs_order_for_chains_stars_and_random_trees(spark, block_size):
    rng, rows, expected = Random(1), [], []
    parent_fns = [
        lambda node: node - 1,
        lambda _: 1,
        lambda node: max(1, node - 2),
        lambda node: rng.randrange(1, node),
    ]
    for tree, (size, get_parent) in enumerate(
        [(1, None), *((60, parent_fn) for parent_fn in parent_fns)]
    ):
        parents = {1: None} | {node: get_parent(node) for node in range(2, size + 1)}
        rows += [(tree, *edge) for edge in parents.items()]
        stack = [1]
        for position in range(1, size + 1):
            expected.append((tree, node := stack.pop(), position))
            stack += [child for child in reversed(parents) if parents[child] == node]
    nodes_df = create_small_df(spark, rows, "tree int, node bigint, parent bigint")
    with large_data_strategies(spark):
        actual = values(depth_first_positions(nodes_df, block_size))
    assert actual == sorted(expected)


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = "\n".join(f"line {i}" for i in range(20_000))
    rows = [
        (None, None, None, None),
        (None, 1, "b", ">" * 5000 + " line 19999\nok"),
        *[(None, 1, "a", long_text)] * 2,
    ]
    chats_df = format_chats(link_replies(table(spark, "conversations", rows)), "%s=%s;")
    assert values(chats_df) == [
        (None, 0, 3, 1, "1,1,null", f"a={long_text};b=ok;unknown=;")
    ]
    assert build_chats(table(spark, "conversations", [])).isEmpty()


def test_conversations_without_quotes_preserve_order_and_text(spark, samples):
    expected = defaultdict(str)
    for row in sorted(
        read_table(samples / "sf0.01", "conversations"), key=lambda row: row["turn"]
    ):
        expected[row["conv_id"]] += f"<|{row['role']}|>\n{row['text']}<|end|>\n"
    assert values(
        reply_ordered_chats(spark, str(samples / "sf0.01")), "conv_id", "text"
    ) == sorted(expected.items())
