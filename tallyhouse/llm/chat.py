"""Render conversations as training text after a minimum-cost repair of their role order.

A very long conversation is never collected into a single row. It is split into parts, and each
part is summarized by its transition cost between every pair of automaton states. The same Viterbi
search then runs over the summaries to pick the boundary states, so the repair is globally optimal.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    expr,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
)

from tallyhouse.llm.batches import Columns, with_computed_columns
from tallyhouse.llm.role_repair import (
    START,
    RepairAction,
    Step,
    TurnRules,
    find_min_cost_path,
    viterbi_forward,
)
from tallyhouse.operators.joins import lookup, union_by_name
from tallyhouse.operators.ranking import with_running_totals
from tallyhouse.sources.storage import materialize

_PART_KEY = ("conv_id", "part")
_TURN_ORDER = ("unnumbered", "turn", "role", "text")
_RENDERED_SCHEMA = (
    "text string, roles array<string>, assistant_spans array<struct<start: long, end: long>>,"
    " n_turns long, n_merged long, n_relabelled long, n_inserted long, repair_cost double"
)
_TRANSITIONS_SCHEMA = (
    "crossings array<struct<entry: string, exit: string, cost: double>>"
)
_BOUNDARIES_SCHEMA = "borders array<struct<entry: string, exit: string>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters and the separator between merged turns. Defaults to ChatML."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    between_merged: str = "\n\n"
    reserved: Sequence[str] = ("<|im_start|>", "<|im_end|>")

    def escape(self, text: str) -> str:
        """Insert a space into each reserved marker so that turn text cannot inject a message."""
        for marker in self.reserved:
            text = text.replace(marker, f"{marker[0]} {marker[1:]}")
        return text


def _find_part_repair_path(
    part: dict, steps: list[Step], rules: TurnRules
) -> tuple[float, list[RepairAction]]:
    """Find the minimum-cost path from the part's entry state to its exit state.

    A null exit state means that the path runs to the end of the conversation.
    """
    exit_costs = rules.ending_costs if part["exit"] is None else {part["exit"]: 0}
    return find_min_cost_path(part["entry"], steps, exit_costs)


def _render(part: dict, rules: TurnRules, template: ChatTemplate) -> tuple:
    """Repair and render one part, returning a row that matches `_RENDERED_SCHEMA`."""
    state = part["entry"]
    turns = part["turns"]
    is_last = part["exit"] is None
    cost, actions = _find_part_repair_path(
        part, [rules.step(turn["role"]) for turn in turns], rules
    )
    repaired_turns = []
    for action, turn in zip(actions, turns, strict=True):
        repaired_turns += [(role, False, "") for role in action.inserted]
        repaired_turns.append(
            (action.role, action.merged, template.escape(turn["text"] or ""))
        )
    repaired_turns += [
        (role, False, "") for role in rules.endings[actions[-1].role] if is_last
    ]

    segments = []
    for role, merged, text in repaired_turns:
        if not merged:
            segments.append((template.closing if state != START else "", state))
            segments.append((template.opening.format(role=role), None))
        segments.append((template.between_merged * merged + text, role))
        state = role
    segments.append((template.closing * is_last, state))
    return (
        "".join(segment for segment, _ in segments),
        [role for role, merged, _ in repaired_turns if not merged],
        _find_role_spans(segments, "assistant"),
        len(turns),
        sum(action.merged for action in actions),
        sum(action.relabelled for action in actions),
        len(repaired_turns) - len(turns),
        cost,
    )


def _find_role_spans(
    segments: list[tuple[str, str | None]], role: str
) -> list[tuple[int, int]]:
    spans, position = [], 0
    for segment, segment_role in segments:
        if segment and segment_role == role:
            start = spans.pop()[0] if spans and spans[-1][1] == position else position
            spans.append((start, position + len(segment)))
        position += len(segment)
    return spans


def _collect_sorted_turns() -> Column:
    return sort_array(collect_set(struct(*_TURN_ORDER))).alias("turns")


def _compute_transition_costs(
    steps: list[Step], rules: TurnRules
) -> list[tuple[str, str, float]]:
    """Return the minimum cost of the steps for every reachable pair of entry and exit states."""
    costs_by_entry = (
        (entry, viterbi_forward(entry, steps)[0]) for entry in rules.followers
    )
    return [
        (entry, state, cost)
        for entry, costs in costs_by_entry
        for state, cost in costs.items()
    ]


def _transitions_to_steps(chain: list[list[dict]], rules: TurnRules) -> list[Step]:
    """Convert the transitions of each part in a chain into a single Viterbi step."""
    steps = [{state: [] for state in rules.followers} for _ in chain]
    for step, transitions in zip(steps, chain, strict=True):
        for transition in transitions:
            step[transition["entry"]].append(
                RepairAction(transition["cost"], transition["exit"])
            )
    return steps


def _resolve_boundary_states(
    summaries: DataFrame, rules: TurnRules, fan_in: int
) -> DataFrame:
    """Return each part's `entry` and `exit` on the minimum-cost path through all `crossings`.

    Consecutive parts are grouped into chains of at most `fan_in`. If a conversation has several
    chains, each is summarized as a single part and resolved recursively.
    """

    def summarize_chains(chains: pa.Array) -> Columns:
        return [
            [
                _compute_transition_costs(
                    _transitions_to_steps(chain.as_py(), rules), rules
                )
                for chain in chains
            ]
        ]

    def resolve_chains(chains: pa.Array) -> Columns:
        def resolve_chain(chain: dict) -> list[tuple[str, str | None]]:
            _, actions = _find_part_repair_path(
                chain, _transitions_to_steps(chain["chain"], rules), rules
            )
            inner_states = [action.role for action in actions[:-1]]
            return list(pairwise([chain["entry"], *inner_states, chain["exit"]]))

        return [[resolve_chain(chain.as_py()) for chain in chains]]

    sorted_transitions = sort_array(collect_list(struct("part", "crossings")))[
        "crossings"
    ]
    by_chain = summaries.groupBy("conv_id", expr(f"part div {fan_in}").alias("part"))
    chains = materialize(by_chain.agg(sorted_transitions.alias("chain")))
    if chains.filter(col("part") > 0).isEmpty():
        chains = _with_default_boundaries(chains)
    else:
        chain_summaries = with_computed_columns(
            chains, col("chain"), _TRANSITIONS_SCHEMA, summarize_chains
        )
        chains = lookup(
            chains,
            _resolve_boundary_states(chain_summaries, rules, fan_in),
            _PART_KEY,
            nulls_match=True,
        )
    resolved = with_computed_columns(
        chains, struct("entry", "exit", "chain"), _BOUNDARIES_SCHEMA, resolve_chains
    )
    states = resolved.select(*_PART_KEY, posexplode("borders").alias("place", "border"))
    part = (col("part") * fan_in + col("place")).alias("part")
    return states.select("conv_id", part, "border.*")


def _with_default_boundaries(parts: DataFrame) -> DataFrame:
    return parts.withColumns({"entry": lit(START), "exit": lit(None).cast("string")})


def _split_long_conversations(
    turns: DataFrame, rules: TurnRules, part_turns: int
) -> DataFrame:
    """Split conversations into parts of `part_turns` turns with optimal `entry`/`exit` states."""

    def summarize_parts(parts: pa.Array) -> Columns:
        return [
            [
                _compute_transition_costs(list(map(rules.step, roles)), rules)
                for roles in parts.to_pylist()
            ]
        ]

    order = [col(name) for name in ("conv_id", *_TURN_ORDER)]
    numbered = with_running_totals(
        turns.distinct().withColumn("one", lit(1)), order, ["one"]
    )
    offsets = numbered.groupBy("conv_id").agg(F.min("running_one").alias("first"))
    part = expr(f"(running_one - first) div {part_turns}").alias("part")
    with_offsets = lookup(numbered, offsets, ["conv_id"], nulls_match=True)
    parts = materialize(
        with_offsets.groupBy("conv_id", part).agg(_collect_sorted_turns())
    )

    summaries = with_computed_columns(
        parts, col("turns.role"), _TRANSITIONS_SCHEMA, summarize_parts
    )
    states = _resolve_boundary_states(summaries, rules, max(part_turns, 2))
    return lookup(parts, states, _PART_KEY, nulls_match=True)


def format_chats(
    turns: DataFrame,
    rules: TurnRules = TurnRules(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 2048,
) -> DataFrame:
    """Repair and render conversations from rows of `conv_id`, `turn`, `role` and `text`.

    Returns one row per `conv_id`, with `part` 0. A conversation with more than `part_turns` turns
    has one row per part instead; concatenating their texts gives the full conversation. Each row
    has the rendered `text`, the `roles` of the messages that start in it, the `assistant_spans` in
    code points for loss masking, counts of turns and of each repair type, and the `repair_cost`.

    The text of every turn is preserved. Turns are sorted by `turn`, nulls last, with ties broken by
    role and then text. Rows are deduplicated, a null text is treated as empty, and a null role as
    unknown. Rows with a null `conv_id` form one conversation. Other columns are ignored.
    """

    def render_parts(parts: pa.Array) -> Columns:
        return list(
            zip(*[_render(part, rules, template) for part in parts.to_pylist()])
        )

    message_cols = [col(name).cast("string") for name in ("role", "text")]
    turns = turns.select(
        "conv_id", isnull("turn").alias("unnumbered"), "turn", *message_cols
    )
    turn_counts = turns.groupBy("conv_id").count()
    long_conv_ids = materialize(
        turn_counts.filter(col("count") > part_turns).select("conv_id")
    )

    short_conv_turns = lookup(
        turns, long_conv_ids, ["conv_id"], "anti", nulls_match=True
    )
    short_convs = short_conv_turns.groupBy("conv_id").agg(_collect_sorted_turns())
    parts = _with_default_boundaries(
        short_convs.withColumn("part", lit(0).cast("long"))
    )
    if not long_conv_ids.isEmpty():
        long_conv_turns = lookup(
            turns, long_conv_ids, ["conv_id"], "semi", nulls_match=True
        )
        parts = union_by_name(
            [parts, _split_long_conversations(long_conv_turns, rules, part_turns)]
        )
    rendered = with_computed_columns(
        parts, struct("entry", "exit", "turns"), _RENDERED_SCHEMA, render_parts
    )
    return rendered.drop("entry", "exit", "turns")
