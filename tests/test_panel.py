"""Tests for the binding model on large and on highly skewed synthetic protein panels."""

import json
import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from bindloom.settings import TrainingSettings
from bindloom.sources.datasets import read_table, create_literal_df

MEASUREMENT_SCHEMA = "id bigint, molecule_smiles string, protein_name string, binds int"
TWO_EPOCH_SETTINGS = TrainingSettings(epochs=2, steps_per_epoch=3)


def make_skewed_panel(spark):
    """Build proteins with 400, 60 and 1 rows, with duplicates, conflicting labels and extra edge cases."""
    rng, rows = np.random.default_rng(0), []
    for protein, n_rows in {"common": 400, "rare": 60, "": 1}.items():
        for _ in range(n_rows):
            molecule = "".join(rng.choice(list("CCON"), 5))
            rows.append(
                (molecule, protein, int(("NN" in molecule) ^ (rng.random() < 0.1)))
            )
    rows += [("", "rare", 1), (None, "rare", 1), ("C", None, 0), ("C", "rare", 2)]
    return create_literal_df(
        spark, [(n, *row) for n, row in enumerate(rows)], MEASUREMENT_SCHEMA
    )


def reference_focal_losses(logits, labels):
    true_prob = 1 / (1 + np.exp(-logits * (2 * labels - 1)))
    return -0.25 * (1 - true_prob) ** 2 * np.log(true_prob)


def test_updates_per_epoch_increases_with_row_count():
    update_counts = [
        TrainingSettings().updates_per_epoch(10**power) for power in range(13)
    ]
    assert update_counts == sorted(set(update_counts)) and update_counts[
        0
    ] == TrainingSettings().updates_per_epoch(0)
    assert (update_counts[0], update_counts[4], update_counts[12]) == (2, 11, 1001)
