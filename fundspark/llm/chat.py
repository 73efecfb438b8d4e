"""Render conversations as training text after a minimum-cost repair of their role sequence."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fundspark.llm import turn_repair
from fundspark.llm.arrays import iter_values
from fundspark.llm.rows import text_or_empty
from fundspark.llm.turn_repair import (
    ASSISTANT,
    ROLES,
    START,
    RepairAutomaton,
    RepairCosts,
)
from fundspark.operators.ordering import with_row_number
from fundspark.session import checkpoint_with_metrics

# Alternative role names used by chat datasets.
_ROLE_ALIASES = {
    "developer": "system",
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
    "function": "tool",
}
_COUNT_COLUMNS = ["n_turns", "n_merged", "n_relabelled", "n_inserted"]
_RENDERED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "text": pa.string(),
        "answer_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        **dict.fromkeys(_COUNT_COLUMNS, pa.int64()),
        "cost": pa.float64(),
        "n_parts": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters and the separator between merged turns. Defaults to ChatML.

    `marker` is escaped as `defused_marker` in turn text, so content cannot inject a turn boundary.
    """

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"
    marker: str = "<|im_"
    defused_marker: str = "<| im_"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    costs: RepairCosts = RepairCosts(),
    part_turns: int = 1024,
) -> DataFrame:
    """Repair and render the turns (`conv_id`, `turn`, `role`, `text`) of each conversation.

    A valid conversation is an optional system turn followed by alternating user and assistant
    turns; a tool turn may replace a user turn. Returns `conv_id`, `part`, `text`, `answer_spans`
    (code point offsets of the assistant's text), turn and repair counts, the repair `cost`, and
    `n_parts`, which is 1 when the row holds the whole conversation.

    Each conversation produces one row, or one row per `part_turns` turns if it is longer.
    Concatenating the parts in order gives the full text, and the repair is still globally optimal.

    Text is never dropped or truncated, and null text is treated as empty. Turns are ordered by
    `turn` (nulls first), role and text; duplicate rows count as separate turns. Null or unknown
    roles are relabelled. Turns with a null id form a single conversation. Ties between equal-cost
    repairs are broken by the order of `ROLES`. Other columns are ignored, and empty input returns
    no rows.
    """
    if part_turns < 2:
        raise ValueError("a part must have room for two turns")
    automaton = RepairAutomaton(costs)
    parts_df, max_parts = _split_into_parts(
        _normalise_turns(turns, template), part_turns
    )
    resolved_df = parts_df.select(
        "*", F.lit(START).alias("entry"), F.lit(None).cast("int").alias("leaving")
    )
    if max_parts > 1:

        @F.arrow_udf("binary")
        def compute_cost_matrix(role_lists: pa.Array) -> pa.Array:
            products = (
                turn_repair.min_plus_product(automaton.steps[roles])
                for roles in iter_values(role_lists)
            )
            return pa.array((product.tobytes() for product in products), pa.binary())

        long_df = parts_df.where("is_long")
        matrices = long_df.select(
            "chat", "part", compute_cost_matrix("turns.role").alias("matrix")
        )
        boundaries_df = _resolve_boundary_states(
            matrices, automaton, max_parts, part_turns
        )
        resolved_df = resolved_df.where("NOT is_long").unionByName(
            long_df.join(boundaries_df, ["chat", "part"])
        )

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                chunk = batch.slice(start, 256).to_pylist()
                rows = [_render_part(part, automaton, template) for part in chunk]
                yield pa.RecordBatch.from_pylist(rows, _RENDERED_SCHEMA)

    return resolved_df.mapInArrow(render_batches, from_arrow_schema(_RENDERED_SCHEMA))


def _normalise_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    role_names = {role: role for role in ROLES[1:]} | _ROLE_ALIASES
    state_by_name = F.map_from_arrays(
        F.lit(list(role_names)), F.lit(list(map(ROLES.index, role_names.values())))
    )
    role = F.try_element_at(state_by_name, F.lower(F.btrim("role", F.lit(" \t\r\n"))))
    text = F.replace(
        text_or_empty(), F.lit(template.marker), F.lit(template.defused_marker)
    )
    return turns.select(
        F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias("chat"),
        F.col("turn").cast("long"),
        F.coalesce(role, F.lit(START)).alias("role"),
        F.make_valid_utf8(text).alias("text"),
    )


def _split_into_parts(turns: DataFrame, part_turns: int) -> tuple[DataFrame, int]:
    """Split each conversation into parts of at most `part_turns` turns.

    Returns the parts (`chat`, `part`, `n_parts`, sorted `turns`, `is_long`) and the maximum number
    of parts in any conversation.
    """
    sort_columns = ["turn", "role", "text"]

    def collect_turns(df: DataFrame, is_long: bool) -> DataFrame:
        sorted_turns = F.sort_array(F.collect_list(F.struct(*sort_columns))).alias(
            "turns"
        )
        parts_df = df.groupBy("chat", "part", "n_parts").agg(sorted_turns)
        return parts_df.withColumn("is_long", F.lit(is_long))

    long_chats_df, metrics = checkpoint_with_metrics(
        turns.groupBy("chat").count().where(F.col("count") > part_turns),
        most=F.max("count"),
    )
    short_df = turns.join(long_chats_df, "chat", "left_anti")
    short_df = short_df.selectExpr("*", "0L AS part", "1L AS n_parts")
    if not metrics["most"]:
        return collect_turns(short_df, False), 1
    part_counts_df = long_chats_df.select(
        "chat", F.ceil(F.col("count") / part_turns).alias("n_parts")
    )
    long_df = with_row_number(
        turns.join(part_counts_df, "chat"), sort_columns, ["chat"]
    )
    long_df = long_df.withColumn("part", F.floor((F.col("position") - 1) / part_turns))
    return collect_turns(short_df, False).union(collect_turns(long_df, True)), -(
        -metrics["most"] // part_turns
    )


def _resolve_boundary_states(
    matrices: DataFrame, automaton: RepairAutomaton, max_parts: int, fan_in: int
) -> DataFrame:
    """Return the optimal entry and exit states for each (`chat`, `part`, `matrix`) row.

    Parts are tree-reduced in groups of `fan_in` and their states are resolved top-down, so no task
    holds more than `fan_in` matrices of a conversation.
    """

    def decode_matrices(buffers: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(buffers)).reshape(-1, len(ROLES), len(ROLES))

    @F.arrow_udf("binary")
    def multiply_matrices(groups: pa.Array) -> pa.Array:
        products = (
            turn_repair.min_plus_product(decode_matrices(buffers)).tobytes()
            for buffers in iter_values(groups)
        )
        return pa.array(products, pa.binary())

    @F.arrow_udf("array<int>")
    def find_state_path(
        groups: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        paths = (
            [
                *automaton.cheapest_states(
                    decode_matrices(buffers), entry_state, exit_state
                )[:-1],
                exit_state,
            ]
            for buffers, entry_state, exit_state in zip(
                iter_values(groups), iter_values(entry_states), iter_values(exit_states)
            )
        )
        return pa.array(paths, pa.list_(pa.int32()))

    sorted_matrices = F.sort_array(F.collect_list(F.struct("part", "matrix")))["matrix"]
    grouped_df = matrices.groupBy(
        "chat", F.floor(F.col("part") / fan_in).alias("group")
    )
    grouped_df = grouped_df.agg(sorted_matrices.alias("matrices")).withColumnRenamed(
        "group", "part"
    )
    if max_parts > fan_in:
        parent_df = grouped_df.select(
            "chat", "part", multiply_matrices("matrices").alias("matrix")
        )
        boundaries_df = _resolve_boundary_states(
            parent_df, automaton, -(-max_parts // fan_in), fan_in
        )
        grouped_df = grouped_df.join(boundaries_df, ["chat", "part"])
    else:
        grouped_df = grouped_df.withColumns(
            {"entry": F.lit(START), "leaving": F.lit(None).cast("int")}
        )
    states, step = F.col("states"), F.col("step")
    return (
        grouped_df.withColumn("states", find_state_path("matrices", "entry", "leaving"))
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.size(states) - 2)))
        .select(
            "chat",
            (F.col("part") * fan_in + step).alias("part"),
            states[step].alias("entry"),
            states[step + 1].alias("leaving"),
        )
    )


def _render_part(
    part: dict, automaton: RepairAutomaton, template: ChatTemplate
) -> dict:
    """Repair and render one part of a conversation.

    A turn is closed only when the next one opens, so merged turns can span part boundaries.
    """
    roles = [turn["role"] for turn in part["turns"]]
    states = automaton.cheapest_states(
        automaton.steps[roles], part["entry"], part["leaving"]
    )
    cost = automaton.steps[roles, states[:-1], states[1:]].sum()
    fragments = []
    spans = []
    offset = 0
    n_inserted = 0

    def open_turns(state: int, new_roles: list[int]) -> str:
        headers = template.closing.join(
            template.opening.format(role=ROLES[r]) for r in new_roles
        )
        return template.closing + headers if state != START and new_roles else headers

    for turn, prev_state, next_state in zip(part["turns"], states, states[1:]):
        filler_roles = (
            []
            if prev_state == next_state
            else turn_repair.find_filler_turns(prev_state, next_state)
        )
        prefix = (
            template.joiner
            if prev_state == next_state
            else open_turns(prev_state, [*filler_roles, next_state])
        )
        fragments += [prefix, turn["text"]]
        offset += len(prefix) + len(turn["text"])
        n_inserted += len(filler_roles)
        if next_state == ASSISTANT:
            spans.append({"start": offset - len(turn["text"]), "end": offset})
    if part["leaving"] is None:
        filler_roles = turn_repair.find_closing_turns(states[-1])
        fragments += [open_turns(states[-1], filler_roles), template.closing]
        n_inserted += len(filler_roles)
        cost += automaton.endings[states[-1]]
    return {
        "conv_id": part["chat"]["conv_id"],
        "part": part["part"],
        "text": "".join(fragments),
        "answer_spans": spans,
        "n_turns": len(roles),
        "n_merged": sum(
            prev_state == next_state
            for prev_state, next_state in zip(states, states[1:])
        ),
        "n_relabelled": sum(
            role != next_state for role, next_state in zip(roles, states[1:])
        ),
        "n_inserted": n_inserted,
        "cost": float(cost),
        "n_parts": part["n_parts"],
    }
