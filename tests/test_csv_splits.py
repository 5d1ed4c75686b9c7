"""Test that CSV files with many splits or unusual names yield all their records in order."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from airweft.plans.imports import import_site_files
from airweft.queries.catalog import QUERIES
from airweft.sources import csv_splits
from airweft.sources.csv_splits import SPLIT_BYTES_CONF_KEY
from tests.support import assert_same_rows, ts_at, column, stated

FIELD_PATTERN = r' *+(?:"(?:[^"]++|"")*+")?+[^,\n]*+'


@pytest.fixture
def split_every(spark):
    yield lambda n_bytes: spark.conf.set(SPLIT_BYTES_CONF_KEY, str(n_bytes))
    spark.conf.unset(SPLIT_BYTES_CONF_KEY)


def split_csv_records(text: str) -> list[str]:
    return re.findall(rf"((?:{FIELD_PATTERN},)*+{FIELD_PATTERN})\n", text + "\n")


@given(st.text('a,\n\n"" é', min_size=1, max_size=60), st.integers(1, 12))
@settings(deadline=None, max_examples=1500)
def test_records_are_independent_of_split_size(tmp_path_factory, body, size):
    file = tmp_path_factory.getbasetemp() / "any.csv"
    text = f'a,"b\nc"\n{body}'
    file.write_text(text, encoding="utf-8")
    offsets = range(0, file.stat().st_size, size)
    split_scans = [
        {"uri": ""} | csv_splits._scan_split(file.as_uri(), offset, offset + size)
        for offset in offsets
    ]
    actual = []
    for byte_range in csv_splits._resolve_record_ranges(
        pa.Table.from_pylist(split_scans)
    ).to_pylist():
        header, *rows = split_csv_records(
            csv_splits._text(file.as_uri(), byte_range["offset"], byte_range["length"])
        )
        assert header == 'a,"b\nc"'
        actual += filter(None, rows)
    assert actual == list(filter(None, split_csv_records(text)[1:]))


def test_history_files_read_in_splits_match_reference_sql(
    spark, awkward_dir, split_every
):
    split_every(9000)
    expected = stated("read_history_files", awkward_dir)
    assert_same_rows(QUERIES["read_history_files"](spark, awkward_dir), expected)
