"""Tests for the token network's predictions and gradients."""

from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from bindloom.plans.modelling import scoring
from tests import plain_network
from tests.support import (
    assert_rows,
    average_precision,
    pairwise_auroc,
    collect_sorted_rows,
    run_sql,
    sample_dir,
)


@pytest.fixture(scope="module")
def plain_prob():
    data_dir = sample_dir("sf0.001")
    weights = plain_network.read_weights(data_dir)
    token_to_id = plain_network.read_token_ids(data_dir)
    return lambda smiles: plain_network.probability(
        plain_network.encode(smiles, token_to_id), weights
    )


def test_score_test_library(spark, plain_prob):
    data_dir = sample_dir("sf0.001")
    rows = collect_sorted_rows(
        run_sql(data_dir, "SELECT id, protein_name, molecule_smiles FROM library_test")
    )
    scored_df = scoring.score_test_library(spark, data_dir)
    assert_rows(
        scored_df,
        [(row_id, protein, plain_prob(smiles)) for row_id, protein, smiles in rows],
    )
    assert collect_sorted_rows(
        scoring.score_test_library(spark, data_dir, batch_size=1)
    ) == collect_sorted_rows(scored_df)


def test_evaluate_checkpoint(spark, plain_prob, tmp_path):
    data_dir = sample_dir("sf0.001")
    query = "SELECT protein_name, binds, molecule_smiles FROM pair_scores WHERE binds IN (0, 1)"
    pairs = [
        (*rest, plain_prob(smiles))
        for *rest, smiles in collect_sorted_rows(run_sql(data_dir, query))
    ]
    pairs = [pair for pair in pairs if pair[2] is not None]
    expected = []
    for protein in {None, *[pair[0] for pair in pairs]}:
        labels_and_scores = list(
            zip(*[pair[1:] for pair in pairs if protein in (None, pair[0])])
        )
        expected.append(
            (
                protein,
                len(labels_and_scores[0]),
                pairwise_auroc(*labels_and_scores),
                average_precision(*labels_and_scores),
            )
        )
    metrics_df = scoring.evaluate_checkpoint(spark, data_dir, str(tmp_path))
    assert_rows(
        metrics_df.select("protein_name", "sample_size", "auroc", "auprc"), expected
    )
    assert (tmp_path / "test_metrics.json").exists()
