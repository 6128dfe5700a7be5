"""Tests that compare reports on small synthetic tables with hand-computed results."""

import json
from math import log, sqrt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from bindloom.operators.means import deterministic_mean
from bindloom.plans.catalog import discover_plans
from bindloom.plans.logs.epochs import apply_early_stopping
from bindloom.sources.datasets import create_literal_df
from tests.awkward_rows import NAN, moment
from tests.support import assert_rows, collect_sorted_rows, write_tables
from tests.uploads import HEADER

T0, T1, T2, T3 = map(moment, range(4))


def numbered(rows):
    return [(row_no, *row) for row_no, row in enumerate(rows, start=1)]


LIBRARY_TABLES = {
    "library_train": numbered(
        [
            ("a", "b", "b", "CC", "HSA", 1),
            ("a", "b", "b", "CC", "HSA", 0),
            ("a", "b", "b", "CC", "BRD4", 0),
            ("a", "b", "b", "CC", "BRD4", 0),
            ("a", "b", "b", "CC", "sEH", 9),
            (None, "c", None, "CO", "HSA", 1),
            ("a", None, None, None, "HSA", 0),
        ]
    ),
    "library_test": numbered(
        [
            ("b", "x", "x", "CN", "HSA"),
            ("b", "x", "x", "CN", "HSA"),
            ("b", "x", "x", "CN", "sEH"),
            (None, "c", "a", "CN", None),
            ("y", None, None, None, "HSA"),
        ]
    ),
    "extra_reads": [
        ("", 7, 0, "s"),
        ("", 1, 0, "s"),
        ("C" * 130, None, 0, "s"),
        (None, 0, 0, "s"),
    ],
    "vocab_lines": numbered([(" C\t",), ("",), ("S",), ("C",)]),
    "pair_scores": numbered(
        [
            ("CN", "HSA", 1, 0.9, T0),
            ("CN", "HSA", 0, 0.5, T0),
            ("CC", "HSA", 1, 0.5, T0),
            ("CC", "HSA", 0, 0.5, T0),
            (None, "HSA", 0, 0.1, T0),
            ("CO", "HSA", 1, NAN, T0),
            ("CO", "HSA", 2, 0.7, T0),
            ("CN", None, 1, 0.7, T0),
            ("c", "sEH", 0, 0.3, T0),
            ("CN", "sEH", 0, 0.3, T0),
        ]
    ),
}
WAREHOUSE_TABLES = {
    "assay_results": [
        *[("C", "HSA", 1, 1, time) for time in (T0, T1, T2, T2)],
        *[(None, "HSA", 0, 1, time) for time in (T0, T1, T2)],
        ("C", "HSA", 0, 2, T3),
        ("N", "HSA", 9, 2, T3),
        ("N", None, 1, 3, T0),
    ],
    "upload_files": [
        (f"uploads/{n}", "in", T0, HEADER, None) for n in ("a.csv", "b.txt")
    ],
    "upload_events": [
        (event_id, time, json.dumps({"bucket": bucket, "name": name}))
        for event_id, time, bucket, name in [
            (1, T1, "in", "uploads/a.csv"),
            (2, T0, "in", "uploads/a.csv"),
            (2, T0, "in", "uploads/a.csv"),
            (3, T0, "in", "uploads/a.csv"),
            (4, T0, "in", "uploads/b.txt"),
            (5, T0, "in", "uploads/c.csv"),
            (6, T0, "lab-archive", "uploads/a.csv"),
            (7, T0, "lab-archive", "Uploads/a.csv"),
            (8, T0, "in", 5),
        ]
    ],
}
TIED_TOKEN_PROBS = [0, 0, 0, 0.5, 0.5] + [0] * 39
LOG_TABLES = {
    "label_scores": numbered(
        [
            (7, [1, 0, 0], [0.5, 0.5, 0.5]),
            (7, [0, 0, 1], [0.5, 0.5, 1.0]),
            (7, [0, 0, 0], [0.25, 0.5, 0.0]),
            (7, [0, 0, 2], [1.0, 0.5, 0.5]),
            (7, [0, 2, 2], [NAN, 0.5, 0.5]),
            (8, [2, 2, 2], [0.5, 0.5, 0.5]),
        ]
    ),
    "token_scores": numbered(
        [
            (
                7,
                [4, 4, 5, 0],
                [4, -1, 5, -1],
                [TIED_TOKEN_PROBS, None, TIED_TOKEN_PROBS, None],
            ),
            (
                7,
                [4, 4, 1, 0],
                [4, 4, -1, -1],
                [[NAN] * 44, TIED_TOKEN_PROBS[1:], None, None],
            ),
        ]
    ),
    "epoch_outputs": numbered(
        [
            (1, "fps", 0, 1, [1, 0, 0], [0.5, 0.5, NAN]),
            (1, "fps", 1, 1, [0, 0, 1], [0.0, 1.0, NAN]),
            *[
                (2, "clf", n, 1, [1], [p])
                for n, p in enumerate([NAN, 0.2, 0.5, 0.5, 0.2, 0.5, 1])
            ],
        ]
    ),
}
# Focal loss for a single label with a predicted probability of 0.5.
FOCAL_LOSS_AT_HALF = 0.25 * 0.5**2 * log(2)


@pytest.fixture(scope="module")
def worked_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        **LIBRARY_TABLES,
        **WAREHOUSE_TABLES,
        **LOG_TABLES,
    )


def test_early_stopping_counts_any_loss_decrease_as_improvement(spark):
    rows = [(1, "clf", epoch, 1 - epoch * 2**-53) for epoch in range(5)]
    losses_df = create_literal_df(
        spark, rows, "run_id long, phase string, epoch_no int, val_loss double"
    )
    assert collect_sorted_rows(apply_early_stopping(losses_df, 3)) == [
        (1, "clf", 4, 1 - 2**-51, 4, 5, False)
    ]


def test_deterministic_mean_is_invariant_to_row_order_and_replication(spark):
    value = F.pow(1.1, col("id") % 500 - 400)
    replicated_dfs = [
        spark.range(500 * n)
        .repartition(n, "id")
        .select(lit(n).alias("n"), value.alias("value"))
        for n in (1, 3, 7)
    ]
    means_df = deterministic_mean(
        replicated_dfs[0].union(replicated_dfs[1]).union(replicated_dfs[2]),
        ["n"],
        col("value"),
    )
    (mean,) = {row["mean"] for row in means_df.collect()}
    assert mean == pytest.approx(
        sum(1.1**power for power in range(-400, 100)) / 500, rel=1e-14
    )


def test_decode_token_ids_with_large_vocabulary(spark, tmp_path):
    lines = numbered((f"[{mass}C]",) for mass in range(3, 2003))
    token_ids = [3, 2002, 2003, None, 0, 0]
    targets = [-1, 2002, -1, -1, 0, -1]
    token_score_rows = [(1, 0, token_ids, targets, []), (2, 0, [], [], [])]
    data_dir = write_tables(tmp_path, vocab_lines=lines, token_scores=token_score_rows)
    assert_rows(
        discover_plans()["decode_token_ids"](spark, data_dir),
        [(1, "[3C][2002C][UNK][UNK]", "[3C][MASK][UNK][UNK][MASK]"), (2, "", "")],
    )
