"""Tests for minimum-cost conversation repair, with and without segmenting. Turns are synthetic."""

import itertools
import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airweft.llm import repair_plan
from airweft.llm.conversations import (
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from airweft.llm.repair_plan import RepairPlanner
from tests.llm import brute_force
from tests.support import create_df, records

TURN_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
CONFLICTING_COLUMNS = (
    "count segment place fault plan turns state is_repeat origin".split()
)


def table(spark, rows: list[tuple]):
    row_dicts = [dict(zip(("conv_id", "turn", "role", "text"), row)) for row in rows]
    extra_columns = (f"'extra' AS {name}" for name in CONFLICTING_COLUMNS)
    return (
        create_df(spark, row_dicts, TURN_SCHEMA)
        .repartition(3)
        .selectExpr("*", *extra_columns)
    )


def brute_force_repair(symbols: str) -> tuple[int, str]:
    faults = (
        "blank" if s == "x" else "truncated" if s.isupper() else None for s in symbols
    )
    return brute_force.find_min_cost_repair(list(zip(symbols.lower(), faults)))[:2]


@pytest.fixture(scope="module")
def messy() -> list[tuple]:
    """Rows with null, duplicate and sparse turn numbers, unusual roles, and every fault type."""
    rng = random.Random(4)
    roles = ["user", "assistant"] * 4 + [
        "system",
        "tool",
        "agent",
        "User",
        "",
        None,
        "😀",
    ]
    texts = [
        None,
        "",
        " \t\n",
        "Again.",
        "Again.",
        "Cut of",
        "Really? \r\n",
        "No. ",
        "é" * 10**5,
    ]
    rows = []
    for conv_id in range(60):
        for turn in range(rng.choice([1, 2, 3, 5, 8, 30])):
            turn_number = rng.choice([turn] * 6 + [None, 3, -5, 10**12])
            text = rng.choice([*texts, *[f"Line {turn}!"] * 14])
            rows += [(conv_id, turn_number, rng.choice(roles), text)] * rng.choice(
                [1] * 9 + [3]
            )
    return rows


def test_planner_matches_brute_force_on_all_short_symbol_strings():
    planner = RepairPlanner()
    for length in range(5):
        for symbols in map("".join, itertools.product("suaoSUAx", repeat=length)):
            plan = planner.plan(symbols)
            assert (plan.cost, plan.audit) == brute_force_repair(symbols), symbols


@given(st.lists(st.tuples(st.sampled_from("suaoSUAOx"), st.integers(1, 9)), max_size=6))
@settings(deadline=None)
def test_planner_matches_brute_force_on_runs_of_repeated_symbols(runs):
    symbols = "".join(symbol * count for symbol, count in runs)
    plan = RepairPlanner().plan(symbols)
    assert (plan.cost, plan.audit) == brute_force_repair(symbols)


def test_million_turn_run_needs_few_matrix_products(monkeypatch):
    calls, original_times = [], repair_plan.times
    monkeypatch.setattr(
        repair_plan, "times", lambda *args: calls.append(1) or original_times(*args)
    )
    costs = RepairPlanner().crossing("u" * 10**6)
    assert (
        costs[repair_plan.START, repair_plan.ASSISTANT] == 500_000 and len(calls) < 40
    )


def test_inserts_missing_turns_into_incomplete_conversation():
    plan = RepairPlanner().plan("x", repair_plan.SYSTEM)
    assert plan[:4] == ("DII", 12, [None, None], ["user", "assistant"])


def test_repairs_example_conversation(spark):
    turns = [
        (0, "system", "Be brief."),
        (1, "user", "Is it raining?"),
        (1, "user", "Is it raining?"),
        (2, "user", "Yes."),
        (5, "user", "  "),
        (6, "assistant", "Anything el"),
    ]
    segments_df = repair_conversations(table(spark, [(7, *turn) for turn in turns]))
    (report,) = records(build_repair_report(segments_df).drop("repaired_sha256"))
    assert list(report.values()) == [7, 2, 1, 1, 1, 3, 7, "KKDRDD"]
    assert [
        (row["role"], row["text"])
        for row in records(explode_repaired_turns(segments_df), "turn")
    ] == [
        ("system", "Be brief."),
        ("user", "Is it raining?"),
        ("assistant", "Yes."),
    ]


@pytest.mark.parametrize("segment_turns", [1024, 3])
def test_report_and_repaired_turns_match_brute_force(spark, messy, segment_turns):
    turns_by_id = defaultdict(list)
    for conv_id, turn, role, text in messy:
        turns_by_id[conv_id].append((turn, role or "", text or ""))
    expected = {
        conv_id: brute_force.repair_conversation(turns_by_id[conv_id])
        for conv_id in range(61)
    }
    turns_df = table(spark, [*messy, (None, 0, "user", "Nobody's.")])
    segments_df = repair_conversations(turns_df, segment_turns)
    report_df = build_repair_report(segments_df, spark.range(61).toDF("conv_id"))
    assert records(report_df, "conv_id") == [
        {"conv_id": n, **expected[n][0]} for n in expected
    ]
    actual = records(explode_repaired_turns(segments_df), "conv_id", "turn")
    assert [tuple(row.values()) for row in actual] == [
        (conv_id, turn, *message)
        for conv_id, (_, repaired) in expected.items()
        for turn, message in enumerate(repaired)
    ]


def test_large_conversation_of_mostly_duplicate_rows_is_segmented(spark):
    turns_df = spark.range(0, 60_000, numPartitions=6).selectExpr(
        "1L AS conv_id",
        "if(id % 3 = 0, id, NULL) AS turn",
        "'user' AS role",
        "if(id % 3 = 0, concat(id, '.'), 'Hello.') AS text",
    )
    segments_df = repair_conversations(turns_df)
    assert segments_df.selectExpr("max(size(turns))").first()[0] == 1024
    (report,) = records(build_repair_report(segments_df))
    assert report["audit"] == "D" * 40_000 + "KR" * 10_000
    assert [report[name] for name in ("duplicate", "illegal", "cost")] == [
        39_999,
        59_999,
        90_000,
    ]


def test_short_conversations_are_shuffled_once(spark, tiny_dir, capsys):
    turns_df = spark.read.parquet(f"{tiny_dir}/conversations.parquet")
    build_repair_report(repair_conversations(turns_df)).explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange"), plan.count("ArrowEvalPython")) == (1, 1)


def test_handles_empty_input_and_extreme_turn_numbers(spark):
    assert records(build_repair_report(repair_conversations(table(spark, [])))) == []
    extremes_df = table(
        spark, [(1, -(2**63), "user", "A."), (1, 2**63 - 1, "assistant", "B.")]
    )
    (report,) = records(build_repair_report(repair_conversations(extremes_df)))
    assert (report["gaps"], report["audit"]) == (None, "KK")
