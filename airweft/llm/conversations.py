"""Minimum-cost structural repair of chat transcripts, with an audit trail of every edit.

Each input row is one turn with ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
ignored. A turn is labelled with the first fault that applies: ``blank`` if it is only whitespace,
``duplicate`` if an earlier turn in the conversation has the same role and text, or ``truncated`` if
it does not end in ``.``, ``!`` or ``?``. Blank and duplicate turns are deleted. The rest are kept,
assigned another role or deleted, and empty turns are inserted, until the conversation is either
empty or an optional system turn followed by user/assistant pairs. Roles are identified by their
first letter. Edit costs are defined in ``repair_plan``.

Turns are ordered by ``turn`` (nulls first), with ties broken by role and text. Repeated rows count
as duplicates, null roles and texts are treated as empty strings, and rows with a null ``conv_id``
are dropped. Texts are never truncated, and empty input produces empty output.

Conversations can be any length. Long ones are split into segments that are repaired by separate
tasks, exchanging only a 4 × 4 matrix per segment. Segmentation does not change the edits.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, asc, col, desc, element_at, expr, lit

from airweft.functions.scalars import array, double
from airweft.llm.repair_plan import (
    TERMINAL_COSTS,
    MIN_PLUS_IDENTITY,
    START,
    STATES,
    RepairPlanner,
    times,
)
from airweft.llm.tables import join_lookup, with_group_aggregates
from airweft.operators.frames import with_expressions, project, aggregate_by
from airweft.session import materialize

SEGMENT_TURNS = 1024
FAULT_TYPES = ("blank", "duplicate", "truncated")

_SEGMENT_KEYS = ["conv_id", "segment"]
_SEGMENT_WINDOW = "OVER (PARTITION BY conv_id ORDER BY segment)"
_FAULT_EXPR = r"""CASE WHEN text NOT RLIKE r'[^\x20\x09-\x0D]' THEN 'blank'
                  WHEN is_repeat THEN 'duplicate'
                  WHEN text NOT RLIKE r'[.!?][\x20\x09-\x0D]*+\z' THEN 'truncated' END"""
_ROLE_SYMBOL_EXPR = "if(left(one.role, 1) IN ('s', 'u', 'a'), left(one.role, 1), 'o')"
_SYMBOLS_EXPR = f"""array_join(transform(turns, one -> CASE WHEN one.fault IS NULL THEN {_ROLE_SYMBOL_EXPR}
    WHEN one.fault = 'truncated' THEN upper({_ROLE_SYMBOL_EXPR}) ELSE 'x' END), '')"""
_PLAN_TYPE = pa.struct(
    {
        "audit": pa.string(),
        "cost": pa.int64(),
        "sources": pa.list_(pa.int32()),
        "roles": pa.list_(pa.string()),
    }
)


def repair_conversations(
    turns: DataFrame, segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Repair conversations, splitting those with more than ``segment_turns`` turns into segments.

    Returns one row per conversation or ``segment``, with the original ``turns`` and their faults,
    the ``previous`` turn if any, the ``repaired`` roles and texts, and the ``cost`` and ``audit``
    of the edits. The audit has one letter per edit: K (keep), R (reassign role), D (delete) or
    I (insert). Ties in cost are broken by choosing the audit that sorts first.
    """
    normalized = project(
        turns.filter("conv_id IS NOT NULL"),
        conv_id="bigint(conv_id)",
        turn="bigint(turn)",
        role="coalesce(string(role), '')",
        text="coalesce(string(text), '')",
    )
    long_conversations = materialize(
        normalized.groupBy("conv_id").count().filter(col("count") > segment_turns)
    )
    if long_conversations.isEmpty():
        return _apply_repairs(_build_single_segments(normalized))
    normalized = join_lookup(normalized, long_conversations, "conv_id")
    single_segments = _build_single_segments(normalized.filter("count IS NULL"))
    split_segments = _split_into_segments(
        normalized.filter("count IS NOT NULL").drop("count"), segment_turns
    )
    return _apply_repairs(single_segments).unionByName(_apply_repairs(split_segments))


def explode_repaired_turns(segments: DataFrame) -> DataFrame:
    """Return one row per repaired turn: ``conv_id``, zero-based ``turn``, ``role`` and ``text``."""
    sizes = project(
        segments.filter("NOT is_whole"), *_SEGMENT_KEYS, size="size(repaired)"
    )
    offsets = project(
        sizes, *_SEGMENT_KEYS, start=f"sum(size) {_SEGMENT_WINDOW} - size"
    )
    with_offsets = with_expressions(
        segments.filter("is_whole"), start="0L"
    ).unionByName(segments.filter("NOT is_whole").join(offsets, _SEGMENT_KEYS))
    exploded = with_offsets.selectExpr("conv_id", "start", "posexplode(repaired)")
    return exploded.selectExpr("conv_id", "start + pos AS turn", "col.role", "col.text")


def build_repair_report(
    segments: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Report fault counts, ``cost``, ``audit`` and ``repaired_sha256`` for each conversation.

    ``gaps`` counts missing turn numbers and is null on 64-bit overflow. ``illegal`` counts invalid
    role transitions between adjacent turns. The digest covers the repaired turns, formatted as
    ``role:text`` lines. If ``expected`` is given, the report has one row for each of its
    conversation IDs, with zero counts for conversations that have no turns.
    """
    previous_turn_expr = "if(place > 0, turns[place - 1], previous)"
    transition_expr = f"concat(left({previous_turn_expr}.role, 1), left(one.role, 1))"
    predicates = {
        "numbers": f"one.turn IS NOT NULL AND NOT one.turn <=> {previous_turn_expr}.turn",
        **{fault: f"one.fault = '{fault}'" for fault in FAULT_TYPES},
        "illegal": f"{transition_expr} NOT IN ('su', 'ua', 'au')",
    }
    segment_stats = with_expressions(
        segments,
        **{
            name: f"bigint(size(filter(turns, (one, place) -> {predicates[name]})))"
            for name in predicates
        },
        first="array_min(turns.turn)",
        last="array_max(turns.turn)",
        lines=r"array_join(transform(repaired, one -> concat(one.role, ':', one.text)), '\n')",
    )
    split_stats = segment_stats.filter("NOT is_whole")
    merged_stats = aggregate_by(
        split_stats,
        ["conv_id"],
        **{name: f"sum({name})" for name in (*predicates, "cost")},
        first="min(first)",
        last="max(last)",
        audit="array_join(sort_array(collect_list(struct(segment, audit))).audit, '')",
    ).join(_compute_digests(split_stats), "conv_id")
    unsplit_stats = with_expressions(
        segment_stats.filter("is_whole"), repaired_sha256="sha2(lines, 256)"
    )
    gaps_expr = "if(numbers > 0, try_subtract(last - (numbers - 1), first), 0L) AS gaps"
    output_columns = (*FAULT_TYPES, "illegal", "cost", "audit", "repaired_sha256")
    report = unsplit_stats.select(merged_stats.columns).union(merged_stats)
    if expected is not None:
        report = expected.select("conv_id").distinct().join(report, "conv_id", "left")
        defaults = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
        report = report.fillna(0).fillna(defaults)
    return report.selectExpr("conv_id", gaps_expr, *output_columns)


def _collect_turns(turns: DataFrame, group_keys: list[str]) -> DataFrame:
    turn_expr = f"struct(turn, role, text, is_repeat, {_FAULT_EXPR} AS fault)"
    return aggregate_by(
        turns, group_keys, turns=f"sort_array(collect_list({turn_expr}))"
    )


def _build_single_segments(turns: DataFrame) -> DataFrame:
    """Collect each short conversation into one segment, using a single shuffle."""
    is_repeat_expr = (
        "row_number() OVER (PARTITION BY conv_id, role, text ORDER BY turn) > 1"
    )
    return with_expressions(
        _collect_turns(
            with_expressions(turns.repartition("conv_id"), is_repeat=is_repeat_expr),
            ["conv_id"],
        ),
        segment="0L",
        previous="get(turns, -1)",
        state=START,
        later_costs=array(map(double, TERMINAL_COSTS)),
        is_last="true",
        is_whole="true",
    )


def _split_into_segments(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Split long conversations into segments, each with its entry ``state`` and ``later_costs``."""

    @arrow_udf("array<double>")
    def compute_transition_costs(symbols: pa.Array) -> pa.Array:
        planner = RepairPlanner()
        return pa.array(
            [
                planner.crossing(segment_symbols).ravel()
                for segment_symbols in symbols.to_pylist()
            ]
        )

    @arrow_udf("array<double>")
    def select_transitions(symbols: pa.Array, later_costs: pa.Array) -> pa.Array:
        planner, matrices = RepairPlanner(), []
        for segment_symbols, costs in zip(symbols.to_pylist(), later_costs.to_pylist()):
            end_states = [
                planner.plan(segment_symbols, state, costs, is_last=False).state
                for state in STATES
            ]
            matrices.append(MIN_PLUS_IDENTITY[:, end_states].ravel())
        return pa.array(matrices)

    # A global sort spreads a conversation across tasks. Including the source partition ID in the
    # sort key also spreads identical rows.
    sorted_turns = with_expressions(turns, origin="spark_partition_id()").sort(
        *turns.columns, "origin"
    )
    hash_expr = "unhex(sha2(concat(sha2(role, 256), text), 256))"
    indexed = materialize(
        with_expressions(
            sorted_turns, place="monotonically_increasing_id()", content=hash_expr
        )
    )
    indexed = with_group_aggregates(
        indexed, ["conv_id", "content"], "place", F.min("place").alias("met")
    )
    flagged = with_expressions(
        indexed, is_repeat="place > met", segment=f"place DIV {segment_turns}"
    )
    segments = materialize(
        with_expressions(_collect_turns(flagged, _SEGMENT_KEYS), symbols=_SYMBOLS_EXPR)
    )

    encoded = segments.select(*_SEGMENT_KEYS, "symbols")
    suffix_costs = _propagate_costs(
        encoded, compute_transition_costs("symbols"), TERMINAL_COSTS, desc("segment")
    )
    encoded = materialize(
        encoded.join(
            suffix_costs.withColumnRenamed("costs", "later_costs"), _SEGMENT_KEYS
        )
    )
    best_transitions = select_transitions("symbols", "later_costs")
    entry_costs = _propagate_costs(
        encoded, best_transitions, MIN_PLUS_IDENTITY[START], asc("segment")
    )
    last_turn = element_at("turns", -1).withField("text", lit("")).alias("last_turn")
    boundaries = project(
        segments.select(*_SEGMENT_KEYS, last_turn).join(entry_costs, _SEGMENT_KEYS),
        *_SEGMENT_KEYS,
        state="int(array_position(costs, 0D)) - 1",
        previous=f"lag(last_turn) {_SEGMENT_WINDOW}",
        is_last=f"lead(segment) {_SEGMENT_WINDOW} IS NULL",
    )
    joined = (
        segments.drop("symbols")
        .join(encoded, _SEGMENT_KEYS)
        .join(boundaries, _SEGMENT_KEYS)
    )
    return with_expressions(joined, is_whole="false")


def _propagate_costs(
    segments: DataFrame, matrix: Column, initial_costs, order: Column
) -> DataFrame:
    """Compute each segment's ``costs`` with an exclusive min-plus scan of its conversation.

    The matrices of the preceding segments in ``order`` are applied to ``initial_costs``.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_id = costs = None
        for batch in filter(len, batches):
            batch_costs = []
            for conv_id, step in zip(
                batch["conv_id"].to_pylist(), batch["step"].to_pylist()
            ):
                batch_costs.append(
                    costs if conv_id == current_id else np.array(initial_costs)
                )
                current_id = conv_id
                costs = times(
                    np.reshape(step, MIN_PLUS_IDENTITY.shape), batch_costs[-1]
                )
            yield batch.select(_SEGMENT_KEYS).append_column(
                "costs", pa.array(batch_costs)
            )

    # Materialize before the shuffle so the matrices are computed on the segments' own partitions.
    steps = materialize(segments.select(*_SEGMENT_KEYS, matrix.alias("step")))
    sorted_steps = steps.repartition("conv_id").sortWithinPartitions("conv_id", order)
    return sorted_steps.mapInArrow(
        scan_partition, "conv_id long, segment long, costs array<double>"
    )


def _apply_repairs(segments: DataFrame) -> DataFrame:
    """Plan repairs in Python from the turn symbols, then apply them to the texts in the JVM."""

    @arrow_udf("audit string, cost long, sources array<int>, roles array<string>")
    def plan_repairs(
        symbols: pa.Array, state: pa.Array, later_costs: pa.Array, is_last: pa.Array
    ) -> pa.Array:
        cost_tuples = map(tuple, later_costs.to_pylist())
        plan_args = list(
            zip(
                symbols.to_pylist(), state.to_pylist(), cost_tuples, is_last.to_pylist()
            )
        )
        planner = RepairPlanner()
        plans = {args: planner.plan(*args)._asdict() for args in set(plan_args)}
        return pa.array([plans[args] for args in plan_args], _PLAN_TYPE)

    plan = plan_repairs(expr(_SYMBOLS_EXPR), "state", "later_costs", "is_last")
    repaired_expr = """zip_with(plan.sources, plan.roles, (source, role) -> struct(
        coalesce(role, turns[source].role) AS role, coalesce(turns[source].text, '') AS text))"""
    output_columns = (
        *_SEGMENT_KEYS,
        "is_whole",
        "turns",
        "previous",
        "plan.cost",
        "plan.audit",
    )
    return project(
        segments.withColumn("plan", plan), *output_columns, repaired=repaired_expr
    )


def _compute_digests(segments: DataFrame) -> DataFrame:
    """Hash each conversation's segments sequentially, since SHA-256 cannot be parallelized."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, conv_rows in groupby(rows, itemgetter("conv_id")):
            hasher = hashlib.sha256()
            for index, lines in enumerate(
                filter(None, map(itemgetter("lines"), conv_rows))
            ):
                hasher.update(b"\n" + lines if index else lines)
            yield pa.record_batch(
                {"conv_id": [conv_id], "repaired_sha256": [hasher.hexdigest()]}
            )

    texts = project(segments, *_SEGMENT_KEYS, lines="binary(lines)")
    sorted_texts = texts.repartition("conv_id").sortWithinPartitions(_SEGMENT_KEYS)
    return sorted_texts.mapInArrow(
        hash_partition, "conv_id long, repaired_sha256 string"
    )
