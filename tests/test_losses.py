"""Tests that better predictions have lower loss, and that losses and AUROC ignore masked labels."""

import math
from functools import partial

import pytest

from bindloom.functions.losses import focal_loss, true_class_prob
from bindloom.operators import token_outputs
from bindloom.plans.logs import epochs
from bindloom.sources.datasets import create_literal_df
from tests.support import assert_rows, collect_sorted_rows

LABEL_SCORES_SCHEMA = "batch_id string, binds array<tinyint>, probs array<float>"
TOKEN_SCORES_SCHEMA = "batch_id string, token_ids array<int>, targets array<int>, probs array<array<float>>"


def test_binary_focal_loss(spark):
    rows = [(1, 0.99), (0, 0.01), (0, 0.99), (1, 0.0), (1, 1.0), (1, None)]
    loss = focal_loss(true_class_prob("label", "prob"))
    scored_df = create_literal_df(spark, rows, "label int, prob double")
    losses = [row[0] for row in scored_df.select(loss).collect()]
    low_loss = -0.25 * 0.01**2 * math.log(0.99)
    high_loss = -0.25 * 0.99**2 * math.log(0.01)
    assert losses == pytest.approx([low_loss, low_loss, high_loss, 25, 0, None])


def test_token_loss_and_auroc(spark):
    targets = [4, -1, 2, 3]
    confident_probs = [
        [0.999 * (token == target) for token in range(5)] for target in targets
    ]
    rows = [
        ("good", [4, 0, 2, 3], targets, confident_probs),
        ("even", [4, 0, 2, 3], targets, [[0.2] * 5] * 4),
    ]
    outputs_df = create_literal_df(spark, rows, TOKEN_SCORES_SCHEMA)
    losses = dict(
        collect_sorted_rows(
            token_outputs.token_focal_loss(outputs_df, 5).select("batch_id", "loss")
        )
    )
    assert losses["good"] < losses["even"] == pytest.approx(-(0.8**2) * math.log(0.2))
    auroc_df = token_outputs.token_auroc(outputs_df.where("batch_id = 'good'"), 5)
    assert_rows(
        auroc_df, [(t, int(t > 1), 1.0 if t > 1 else None, 1.0) for t in range(5)]
    )
