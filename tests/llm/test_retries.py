"""Test that archives written directly by tasks stay intact after mid-task failures and retries."""

import multiprocessing
from concurrent.futures import ProcessPoolExecutor

from pyspark import TaskContext

from airweft.llm import warc_files
from airweft.session import build_session

RECORDS, TASKS = 400, 2


def write_with_failing_first_attempts(folder: str) -> int:
    """Write records, failing each task's first attempt halfway through.

    Must run in a separate process because the shared session never retries tasks.
    """
    original_encode = warc_files._encode_gzip_members

    def encode_with_failure(batches, max_file_bytes):
        for i, member in enumerate(original_encode(batches, max_file_bytes)):
            if i == RECORDS // TASKS // 2 and TaskContext.get().attemptNumber() == 0:
                raise OSError("A failure made up for the test.")
            yield member

    warc_files._encode_gzip_members = encode_with_failure
    with build_session("retries", f"local[{TASKS},2]") as spark:
        spark.sparkContext.setLogLevel("OFF")
        df = spark.range(0, RECORDS, 1, TASKS).selectExpr(
            "concat('WARC-Record-ID: ', id) AS header", "binary(string(id)) AS block"
        )
        return warc_files.write_records(df, folder, max_file_bytes=2000)


def test_task_retries_write_each_record_exactly_once(spark, tmp_path):
    folder = tmp_path / "archives"
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        num_written = pool.submit(
            write_with_failing_first_attempts, str(folder)
        ).result(300)
    assert len(list(folder.glob(".*.open"))) == TASKS
    blocks = [
        int(row.block) for row in warc_files.read_records(spark, str(folder)).collect()
    ]
    assert num_written == RECORDS and sorted(blocks) == list(range(RECORDS))
