"""Data quality checks that find and report invalid input. Invalid input never fails a job."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from airweft.functions.documents import parse_json_body
from airweft.functions.scalars import evaluate_once, text
from airweft.operators.frames import with_expressions, project, aggregate_by

log = logging.getLogger(__name__)


def find_issues(
    df: DataFrame, source: str, id_column: str, problem_expr: str
) -> DataFrame:
    """Return one issue for each row where ``problem_expr`` is not null."""
    issues_df = project(df, source=text(source), id=id_column, problem=problem_expr)
    return issues_df.filter("problem IS NOT NULL")


def find_invalid_responses(
    responses_df: DataFrame,
    source: str,
    id_column: str,
    schema: str,
    array_path: str,
    checks: Mapping[str, str],
) -> DataFrame:
    """Return one issue for each response whose ``body`` yields no rows with the decoder's schema.

    ``checks`` maps problem labels to SQL conditions that each must hold for some array ``entry``.
    """
    entries_expr = f"reply.{array_path}"
    check_clauses = " ".join(
        f"WHEN exists({entries_expr}, entry -> {condition}) IS NOT TRUE THEN {text(problem)}"
        for problem, condition in checks.items()
    )
    problem_expr = f"""CASE WHEN body IS NULL OR trim(body) = '' THEN 'empty body'
                       WHEN reply IS NULL THEN 'not a JSON object'
                       WHEN {entries_expr} IS NULL THEN 'no {array_path} array'
                       WHEN size({entries_expr}) = 0 THEN 'empty array' {check_clauses} END"""
    parsed_df = with_expressions(
        responses_df, reply=evaluate_once(parse_json_body("body", schema))
    )
    return find_issues(parsed_df, source, id_column, problem_expr).distinct()


def report_issues(issues_df: DataFrame) -> dict[tuple[str, str], int]:
    """Log the issue count and an example ID per source and problem, and return the counts."""
    summary_rows = aggregate_by(
        issues_df, ["source", "problem"], n="count(*)", example="min(id)"
    ).collect()
    for source, problem, count, example_id in sorted(summary_rows):
        log.warning("%s: %s (%d in all; see id %d)", source, problem, count, example_id)
    return {(row.source, row.problem): row.n for row in summary_rows}
