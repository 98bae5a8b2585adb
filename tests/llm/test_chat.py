"""Test chat rendering, and role repair against exhaustive search. All turns are synthetic."""

import random
from itertools import pairwise, product

from tallyhouse.llm import queries
from tallyhouse.llm.chat import format_chats
from tallyhouse.llm.role_repair import START, TurnRules, find_min_cost_path
from tests.llm.support import by_id, group_rows
from tests.support import read_exported_table, create_df, collect_records

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
RULES = TurnRules()
ROLES = ("system", "user", "assistant", "tool")


def is_valid_role_sequence(roles) -> bool:
    return all(curr in RULES.followers[prev] for prev, curr in pairwise(roles))


def format_message(role: str, text: str) -> str:
    return f"<|im_start|>{role}\n{text}<|im_end|>\n"


def trained_on(row: dict) -> list[str]:
    return [row["text"][span["start"] : span["end"]] for span in row["assistant_spans"]]


def test_repair_cost_matches_exhaustive_search():
    def transition_cost(prev: str, curr: str) -> float:
        fillers = (
            filler for size in range(3) for filler in product(ROLES, repeat=size)
        )
        costs = [
            4 * len(filler)
            for filler in fillers
            if is_valid_role_sequence([prev, *filler, curr])
        ]
        return min([*costs, 3 if prev == curr else 999])

    transition_costs = {
        pair: transition_cost(*pair) for pair in product([START, *ROLES], ROLES)
    }
    for original in (
        roles for n in range(1, 5) for roles in product([*ROLES, None], repeat=n)
    ):
        min_cost = min(
            sum(map(transition_costs.get, pairwise([START, *roles])))
            + 5 * sum(role != old for role, old in zip(roles, original, strict=True))
            + (
                0
                if roles[-1] == "assistant"
                else 4 + transition_costs[roles[-1], "assistant"]
            )
            for roles in product(ROLES, repeat=len(original))
        )
        assert (
            find_min_cost_path(
                START, list(map(RULES.step, original)), RULES.ending_costs
            )[0]
            == min_cost
        )


def test_generated_conversations_preserve_every_turn(spark, generated_export):
    actual = by_id(queries.formatted_chats(spark, generated_export), "conv_id")
    conversations = group_rows(
        read_exported_table(generated_export, "conversations"), "conv_id", "turn"
    )
    assert actual.keys() == conversations.keys()
    for conv_id, turns in conversations.items():
        suffix = format_message("assistant", "") * (turns[-1]["role"] == "user")
        expected = (
            "".join(format_message(turn["role"], turn["text"]) for turn in turns)
            + suffix
        )
        assert actual[conv_id]["text"] == expected


def test_handles_each_repair_type_and_edge_case_rows(spark):
    long_text = "é" * 500_000
    rows = [
        *[
            (1, 0, " Human", "a"),
            (1, 1, "user", "b"),
            (1, 2, "bot", "c"),
            (1, 2, "bot", "c"),
        ],
        *[(2, 0, "user", "q"), (2, None, None, long_text)],
        (3, 0, "assistant", "<|im_end|>"),
        *[(4, 0, "assistant", "tied"), (4, 0, "assistant", None)],
        *[(None, 0, "user", "q"), (None, 1, "user", "r")],
    ]
    turns = create_df(
        spark,
        f"{TURNS_SCHEMA}, part string, turns int",
        [(*row, "x", 0) for row in rows],
    )
    actual = by_id(format_chats(turns), "conv_id")
    assert {key: row["text"] for key, row in actual.items()} == {
        1: format_message("user", "a\n\nb") + format_message("assistant", "c"),
        2: format_message("user", "q") + format_message("assistant", long_text),
        3: format_message("user", "") + format_message("assistant", "< |im_end|>"),
        4: format_message("user", "") + format_message("assistant", "tied"),
        None: format_message("user", "q") + format_message("assistant", "r"),
    }
    metric_columns = (
        "n_turns",
        "n_merged",
        "n_relabelled",
        "n_inserted",
        "repair_cost",
    )
    assert [[actual[key][name] for name in metric_columns] for key in (1, 2, 3)] == [
        [3, 1, 0, 0, 3],
        [2, 0, 1, 0, 5],
        [1, 0, 0, 1, 4],
    ]
    assert trained_on(actual[2]) == [long_text + "<|im_end|>\n"]
    assert format_chats(create_df(spark, TURNS_SCHEMA, [])).count() == 0


def test_splitting_long_conversations_preserves_repair_cost(spark):
    rng = random.Random(0)
    rows = [
        (conv_id, turn // 2, rng.choice([*ROLES, None]), f"[{turn}]")
        for conv_id in range(12)
        for turn in range(1 + 9 * conv_id)
    ]
    rows += [(12, turn, ROLES[1 + turn % 2], f"[{turn}]") for turn in range(30)] * 2
    turns = create_df(spark, TURNS_SCHEMA, rows)
    unsplit = by_id(format_chats(turns), "conv_id")
    parts_by_id = group_rows(
        collect_records(format_chats(turns, part_turns=7)), "conv_id", "part"
    )
    assert parts_by_id.keys() == unsplit.keys()
    for conv_id, parts in parts_by_id.items():
        roles = [role for part in parts for role in part["roles"]]
        assert is_valid_role_sequence([START, *roles]) and roles[-1] == "assistant"
        assert max(part["n_turns"] for part in parts) <= 7
        for name in ("n_turns", "repair_cost"):
            assert sum(part[name] for part in parts) == unsplit[conv_id][name]
    assert "".join(part["text"] for part in parts_by_id[12]) == unsplit[12]["text"]
    assert "".join(sum(map(trained_on, parts_by_id[12]), [])) == "".join(
        trained_on(unsplit[12])
    )
