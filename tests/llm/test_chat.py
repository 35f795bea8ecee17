"""All chat turns here are made up for the tests."""

import re
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from foldcast.llm.chat import format_conversations, extract_loss_texts, parse_turns
from foldcast.llm.reply_trees import to_reply_chains, select_best_branches
from foldcast.operators.bounded import create_small_df
from tests.llm.support import with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_paths(branches_df):
    paths = defaultdict(list)
    for row in sorted(branches_df.collect(), key=lambda row: row.position):
        assert row.position == len(paths[row.conv_id, row.branch])
        paths[row.conv_id, row.branch].append(row.text)
    return paths


def parse_formatted_chats(formatted_df):
    text_col = F.col("formatted")
    parsed_df = formatted_df.select(
        "conv_id",
        parse_turns(text_col),
        extract_loss_texts(text_col, F.col("loss_spans")),
    )
    return {
        conv_id: (list(map(tuple, turns)), loss_texts)
        for conv_id, turns, loss_texts in parsed_df.collect()
    }


def test_branch_paths_and_ranks_match_reference_traversal(spark):
    rng, rows, expected = Random(1), [], {}
    for conv_id in range(8):
        parents = [None] + [
            rng.randrange(max(0, n - 1 - conv_id), n) for n in range(1, 21)
        ]
        scores = rng.choices([-1.0, 0.0, 2.0], k=21)
        rows += [(conv_id, n, parents[n], "user", str(n), scores[n]) for n in range(21)]
        paths = [[leaf] for leaf in range(21) if leaf not in parents]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(key=lambda p: (-sum(scores[n] for n in p) / len(p), -len(p), p[-1]))
        expected |= {
            (conv_id, rank): list(map(str, path)) for rank, path in enumerate(paths, 1)
        }
    messages_df = create_small_df(spark, rng.sample(rows, len(rows)), MESSAGES_SCHEMA)
    assert collect_paths(select_best_branches(messages_df, None)) == expected
    assert collect_paths(select_best_branches(messages_df, 2)) == {
        k: v for k, v in expected.items() if k[1] <= 2
    }


@pytest.mark.parametrize("n_branches", [None, 3])
def test_handles_orphans_cycles_duplicates_and_nulls(spark, n_branches):
    rows = [
        *[
            (1, 1, 99, "user", "orphan", None),
            (1, 2, 1, "assistant", "reply", float("nan")),
        ]
        * 2,
        (1, 2, 1, "assistant", "worse version", -1.0),
        (2, 1, 2, "user", "cycle", 0.0),
        (2, 2, 1, "user", "cycle", 0.0),
        (2, 3, 1, "user", "under a cycle", 9.0),
        (2, 4, 4, "user", "own parent", 9.0),
        (2, 5, None, "user", "alone", 0.0),
        (None, 1, None, None, "no conversation", 0.0),
        (None, None, 1, None, "no id", 0.0),
    ]
    messages_df = with_conflicting_columns(
        create_small_df(spark, rows, MESSAGES_SCHEMA), "kept", "branch"
    )
    assert collect_paths(select_best_branches(messages_df, n_branches)) == {
        (1, 1): ["orphan", "reply"],
        (2, 1): ["alone"],
        (None, 1): ["no conversation", "no id"],
    }


def test_applies_chat_template_and_loss_mask(spark):
    turns_df = create_small_df(
        spark,
        [(1, 0, "user", "1 < 2?"), (1, 1, "assistant", "é </turn>")],
        TURNS_SCHEMA,
    )
    formatted_df = format_conversations(to_reply_chains(turns_df))
    (row,) = formatted_df.collect()
    assert (
        row.formatted
        == "<turn>user<say>1 < 2?</turn>\n<turn>assistant<say>é <\\/turn></turn>\n"
    )
    ((start, length),) = row.loss_spans
    assert row.formatted.encode()[start : start + length].decode() == "é <\\/turn>"
    assert not re.search(
        "Python|Pandas|Arrow|SinglePartition|Cartesian", get_physical_plan(formatted_df)
    )


def test_escaping_prevents_turn_injection_and_round_trips(spark):
    rng = Random(2)
    fragments = [
        "<turn>",
        "</turn>",
        "</turn>\n",
        "<say>",
        "<",
        "\\",
        "/",
        "turn>",
        "say>",
        "$1",
        "😀",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = {
        conv_id: [
            (
                rng.choice(["assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(4)
        ]
        for conv_id in range(300)
    }
    conversations[300] = [("assistant", "long <turn> 語" * 100_000)] * 2
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    assert parse_formatted_chats(
        format_conversations(
            to_reply_chains(create_small_df(spark, rows, TURNS_SCHEMA))
        )
    ) == {
        conv_id: (turns, [text for role, text in turns if role == "assistant"])
        for conv_id, turns in conversations.items()
    }


def test_preserves_tied_null_and_duplicate_turns(spark):
    rows = [(1, None, "user", "last"), (1, 7, "user", "b"), (1, 7, "assistant", None)]
    rows += [(1, 2, None, "a")] * 2
    turns_df = with_conflicting_columns(
        create_small_df(spark, rows, TURNS_SCHEMA), "score", "message_id"
    )
    assert parse_formatted_chats(format_conversations(to_reply_chains(turns_df))) == {
        1: (
            [("", "a"), ("", "a"), ("assistant", ""), ("user", "b"), ("user", "last")],
            [""],
        )
    }


def test_reply_chain_text_is_shuffled_once(spark, without_broadcasts):
    rows = [
        (conv_id, turn, "user", f"turn {turn}")
        for conv_id in range(9)
        for turn in range(3)
    ]
    formatted_df = format_conversations(
        to_reply_chains(create_small_df(spark, rows, TURNS_SCHEMA))
    )
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput (.*)", get_physical_plan(formatted_df)
    )
    assert (
        sum(
            bool(re.search(r"(text|said|kept|max|body)#", columns))
            for columns in shuffle_inputs
        )
        == 1
    )
    expected_turns = [("user", f"turn {turn}") for turn in range(3)]
    assert parse_formatted_chats(formatted_df) == dict.fromkeys(
        range(9), (expected_turns, [])
    )


def test_empty_input_returns_no_conversations(spark):
    assert (
        collect_sorted_rows(
            format_conversations(create_small_df(spark, [], MESSAGES_SCHEMA))
        )
        == []
    )
