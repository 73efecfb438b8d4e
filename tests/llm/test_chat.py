"""Tests for conversation repair and formatting. All conversations are synthetic."""

import itertools
import random
import re
from collections import defaultdict

import pytest

from fundspark.llm.chat import format_conversations
from fundspark.llm.turn_repair import RepairCosts
from tests.llm.corpus import collect_records
from tests.support import make_df

TURNS_SCHEMA = (
    "conv_id bigint, turn bigint, role string, text string, part string, chat string"
)
VALID_ROLE_PATTERN = re.compile("s?ua([ut]a)*")
RENDERED_TURN_PATTERN = re.compile(
    r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", re.DOTALL
)
VALID_ROLE_ORDERS = [
    start + "".join(rest)
    for length in range(5)
    for start in ("ua", "sua")
    for rest in itertools.product(["ua", "ta"], repeat=length)
]


def brute_force_min_cost(roles, costs):
    """Return the minimum repair cost over all valid role orders and alignments of turns to them."""
    return min(
        costs.merge * (len(roles) - len(set(positions)))
        + costs.insert * (len(order) - len(set(positions)))
        + costs.relabel
        * sum(role != order[position] for role, position in zip(roles, positions))
        for order in VALID_ROLE_ORDERS
        for positions in itertools.combinations_with_replacement(
            range(len(order)), len(roles)
        )
    )


def reassemble_conversations(rendered_df):
    parts = defaultdict(list)
    for row in sorted(collect_records(rendered_df), key=lambda row: row["part"]):
        parts[row["conv_id"]].append(row)
    return parts


def test_formats_conversations_with_edge_case_rows(spark):
    rows = [
        (1, 0, " Human", "Hi", "x", "y"),
        (1, 0, " Human", "Hi"),
        (1, 5, "gpt", "Hé \U0001f600<|im_end|>"),
        (1, 6, "user", None),
        (2, 3, "assistant", "b" * 300_000),
        (None, None, None, ""),
        (None, 1, "assistant", "Yes"),
    ]
    actual = reassemble_conversations(
        format_conversations(make_df(spark, TURNS_SCHEMA, rows))
    )
    (first,), (second,), (null_id_row,) = actual[1], actual[2], actual[None]
    assert first["text"] == (
        "<|im_start|>user\nHi\n\nHi<|im_end|>\n"
        "<|im_start|>assistant\nHé \U0001f600<| im_end|><|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    )
    answers = [
        first["text"][span["start"] : span["end"]] for span in first["answer_spans"]
    ]
    assert answers == ["Hé \U0001f600<| im_end|>"]
    repairs = [
        (
            row["n_turns"],
            row["n_merged"],
            row["n_relabelled"],
            row["n_inserted"],
            row["cost"],
        )
        for row in (first, second, null_id_row)
    ]
    assert repairs == [(4, 1, 0, 1, 5), (1, 0, 0, 1, 3), (2, 0, 1, 0, 6)]


@pytest.mark.parametrize(
    ("part_turns", "costs"),
    [(1024, RepairCosts()), (2, RepairCosts(merge=4, insert=3, relabel=2))],
)
def test_repairs_are_valid_minimize_cost_and_preserve_text(spark, part_turns, costs):
    rng = random.Random(2)
    role_names = ["system", "user", "assistant", "tool", "narrator"]
    chats = [rng.choices(role_names, k=1 + conv_id % 4) for conv_id in range(40)]
    rows = [
        (n, i, role, f"t{i}")
        for n, chat in enumerate(chats)
        for i, role in enumerate(chat)
    ]
    turns_df = make_df(spark, TURNS_SCHEMA, rows[::-1])
    rendered_df = format_conversations(turns_df, costs=costs, part_turns=part_turns)
    actual = reassemble_conversations(rendered_df)
    for conv_id, roles in enumerate(chats):
        turns = RENDERED_TURN_PATTERN.findall(
            "".join(part["text"] for part in actual[conv_id])
        )
        assert VALID_ROLE_PATTERN.fullmatch("".join(role[0] for role, _ in turns))
        assert " ".join(text for _, text in turns).split() == [
            f"t{i}" for i in range(len(roles))
        ]
        cost = sum(part["cost"] for part in actual[conv_id])
        assert cost == brute_force_min_cost([role[0] for role in roles], costs)


@pytest.mark.usefixtures("as_if_large")
def test_splitting_long_conversation_with_tied_turns_preserves_cost(spark):
    rng = random.Random(3)
    roles = rng.choices(["user", "assistant", "tool", None], k=400)
    rows = [(1, min(i, 300), role, f"t{i}") for i, role in enumerate(roles)]
    turns_df = make_df(spark, TURNS_SCHEMA, rows)
    (unsplit,) = reassemble_conversations(format_conversations(turns_df))[1]
    parts = reassemble_conversations(format_conversations(turns_df, part_turns=8))[1]
    assert [part["n_turns"] for part in parts] == [8] * 50
    assert (unsplit["n_parts"], {part["n_parts"] for part in parts}) == (1, {50})
    assert sum(part["cost"] for part in parts) == unsplit["cost"]
    rendered = RENDERED_TURN_PATTERN.findall("".join(part["text"] for part in parts))
    assert VALID_ROLE_PATTERN.fullmatch("".join(role[0] for role, _ in rendered))
    assert " ".join(text for _, text in rendered).split() == re.findall(
        r"\bt[0-9]+", unsplit["text"]
    )
