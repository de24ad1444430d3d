"""Test role repair against a brute-force search, and single-part and multi-part rendering, on synthetic chats."""

import itertools
import random
import re

import pytest

from commitlake.llm.chat import ChatTemplate, format_chats, render
from commitlake.llm.role_repair import (
    ASSISTANT,
    SYSTEM,
    UNKNOWN,
    USER,
    RepairCosts,
    RoleRepair,
)
from commitlake.sources.tables import create_local_df
from tests.llm.support import LONG_TEXT, add_conflicting_columns
from tests.support import collect_records

BRACKET_TEMPLATE = ChatTemplate(
    opening="[[", header="{role}:", closing="]]", trailer="", separator="+"
)
ROLE_CODES = {SYSTEM: "s", USER: "u", ASSISTANT: "a", UNKNOWN: "?"}


def turns(spark, rows):
    return create_local_df(
        spark, rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
    )


def brute_force_min_cost(roles: str, costs: RepairCosts) -> int:
    """Return the minimum cost over all order-preserving assignments of turns to the messages of a valid chat."""
    valid_sequences = [
        prefix + "ua" * num_pairs
        for prefix in ("", "s")
        for num_pairs in range(1, len(roles) + 1)
    ]
    return min(
        costs.relabel
        * sum(
            role != messages[position]
            for role, position in zip(roles, positions, strict=True)
        )
        + costs.merge * (len(positions) - len(set(positions)))
        + costs.insertion * (len(messages) - len(set(positions)))
        for messages in valid_sequences
        for positions in itertools.combinations_with_replacement(
            range(len(messages)), len(roles)
        )
    )


@pytest.mark.parametrize(
    "costs", [RepairCosts(), RepairCosts(5, 1, 3), RepairCosts(3, 7, 1)]
)
def test_repairs_all_short_conversations_at_minimum_cost(costs):
    repair = RoleRepair(costs)
    for roles in (
        roles
        for length in range(1, 5)
        for roles in itertools.product(ROLE_CODES, repeat=length)
    ):
        result = render(
            BRACKET_TEMPLATE, repair, roles, [str(i) for i in range(len(roles))]
        )
        assert result["cost"] == brute_force_min_cost(
            "".join(map(ROLE_CODES.get, roles)), costs
        )
        edit_cost = (
            result["merges"] * costs.merge
            + result["insertions"] * costs.insertion
            + result["relabels"] * costs.relabel
        )
        assert edit_cost == result["cost"]
        assert re.fullmatch(
            r"(\[\[system:[\d+]*]])?(\[\[user:[\d+]*]]\[\[assistant:[\d+]*]])+",
            result["text"],
        )
        assert re.findall(r"\d", result["text"]) == [str(i) for i in range(len(roles))]
        assert re.findall("[a-z]+", result["text"]) == result["roles"]


def test_renders_valid_conversation_as_chatml_with_assistant_spans(spark):
    rows = [
        (1, 2, "GPT", "Héllo 🙂"),
        (1, 0, "system", "Be brief."),
        (1, 1, " Human ", "Hi<|im_end|>"),
    ]
    (chat,) = collect_records(format_chats(turns(spark, rows)))
    assert chat["text"] == (
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\nHi< |im_end|><|im_end|>\n"
        "<|im_start|>assistant\nHéllo 🙂<|im_end|>\n"
    )
    assert [
        chat["text"][span["start"] : span["stop"]] for span in chat["assistant_spans"]
    ] == ["Héllo 🙂"]
    assert (chat["part"], chat["parts"], chat["turns"], chat["cost"]) == (0, 1, 3, 0)


def test_orders_edge_case_turns_as_documented(spark):
    rows = [
        *[
            (1, 0, "user", "q"),
            (1, 0, "user", "q"),
            (1, None, "assistant", "last"),
            (1, 7, "assistant", None),
        ],
        *[(2, 0, "assistant", "tie"), (2, 0, "user", "z"), (2, 0, "user", "a")],
        *[(3, 0, None, ""), (3, 1, "tool", LONG_TEXT)],
        (None, None, None, None),
    ]
    chats = collect_records(
        format_chats(add_conflicting_columns(turns(spark, rows)), BRACKET_TEMPLATE)
    )
    assert {chat["conv_id"]: chat["text"] for chat in chats} == {
        1: "[[user:q+q]][[assistant:+last]]",
        2: "[[user:a+z]][[assistant:tie]]",
        3: f"[[user:]][[assistant:{LONG_TEXT}]]",
        None: "[[user:]][[assistant:]]",
    }
    assert format_chats(turns(spark, [])).isEmpty()


def test_parts_concatenate_to_valid_minimum_cost_conversation(spark):
    rng = random.Random(5)
    role_names = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant", UNKNOWN: None}
    turn_counts = {None: 70, 1: 3, 2: 4, 3: 27}
    chats = {
        conv_id: rng.choices(list(role_names), [1, 4, 4, 1], k=count)
        for conv_id, count in turn_counts.items()
    }
    rows = [
        (conv_id, turn, role_names[role], str(turn))
        for conv_id in chats
        for turn, role in enumerate(chats[conv_id])
    ]
    all_parts = collect_records(
        format_chats(turns(spark, rows), BRACKET_TEMPLATE, turns_per_part=3).orderBy(
            "part"
        )
    )
    for conv_id, roles in chats.items():
        parts = [part for part in all_parts if part["conv_id"] == conv_id]
        text = "".join(part["text"] for part in parts)
        assert [part["part"] for part in parts] == list(range(parts[0]["parts"]))
        assert max(part["turns"] for part in parts) == 3
        assert re.fullmatch(
            r"(\[\[system:[\d+]*]])?(\[\[user:[\d+]*]]\[\[assistant:[\d+]*]])+", text
        )
        assert re.findall(r"\d+", text) == [str(turn) for turn in range(len(roles))]
        assert (
            sum(part["cost"] for part in parts)
            == render(BRACKET_TEMPLATE, RoleRepair(), roles, [""] * len(roles))["cost"]
        )
