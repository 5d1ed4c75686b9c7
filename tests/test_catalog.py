"""Test that the query catalog is complete and its queries can be run by name."""

import inspect
import re
from pathlib import Path

from airweft.cli import main
from airweft.queries.catalog import QUERIES


def test_every_query_accepts_spark_and_data_dir():
    signatures = {
        tuple(inspect.signature(query).parameters) for query in QUERIES.values()
    }
    assert signatures == {("spark", "data_dir")}


def test_documentation_lists_every_query():
    page = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"^\| \[?`(\w+)`", page, re.M)) == sorted(QUERIES)


def test_query_runs_from_cli(spark, tiny_dir, capsys):
    assert main(["query", "site_coverage", tiny_dir], spark) == 0
    assert "sensor_readings" in capsys.readouterr().out
