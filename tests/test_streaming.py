"""Tests that streaming jobs count each row exactly once, despite late data and restarts."""

import json

import pytest
from bindloom.schemas import TABLE_SCHEMAS
from bindloom.sources.datasets import create_literal_df
from bindloom.sources.vocabulary import Vocabulary
from bindloom.streaming import features, monitors
from bindloom.streaming.job import read_table_stream
from tests.awkward_rows import moment
from tests.support import assert_rows
from tests.uploads import stored

EARLY, LATE = moment(24), moment(25)
ASSAY_MICRO_BATCHES = [
    [("CCO", "HSA", 1, 1, LATE), ("CCO", "HSA", 1, 1, LATE), (None, "HSA", 0, 1, LATE)],
    [("NCNO", "HSA", 0, 1, EARLY), ("C", "HSA", 0, 1, LATE), ("N", "HSA", 9, 1, LATE)],
]


def make_vocabulary(spark, n_lines):
    """Build a vocabulary in which only the last token appears in the test data."""
    lines = [*[f"[{mass}U]" for mass in range(1, n_lines)], " C"]
    return Vocabulary(
        create_literal_df(
            spark, enumerate(lines, start=1), TABLE_SCHEMAS["vocab_lines"]
        )
    )


def test_job_runs_in_background(spark, tmp_path):
    create_literal_df(
        spark, ASSAY_MICRO_BATCHES[0], TABLE_SCHEMAS["assay_results"]
    ).write.parquet(f"{tmp_path}/inbox")
    assay_stream = read_table_stream(spark, f"{tmp_path}/inbox", "assay_results")
    job = monitors.build_daily_binder_ratios_job(assay_stream, f"{tmp_path}/job")
    query = job.start("100 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.result(), [(LATE.date(), "HSA", 2, 2, 1.0)])
