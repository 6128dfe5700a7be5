"""Tests for training jobs: exact optimizer steps where reproducible, held-out accuracy otherwise."""

import json
import math

import numpy as np
import pytest

from bindloom.functions.tokens import SPECIAL_TOKENS
from bindloom.models.regularized import fit_candidates
from bindloom.models.shards import Shards
from bindloom.plans.modelling import heads, selection
from bindloom.schemas import TARGETS
from bindloom.sources.datasets import read_table, create_literal_df
from bindloom.sources.tensors import read_checkpoint
from tests import plain_network
from tests.support import assert_rows, collect_sorted_rows, run_sql, sample_dir


def read_measurements(data_dir, table, protein):
    query = f"""
        SELECT molecule_smiles, binds FROM {table}
        WHERE protein_name = '{protein}' AND molecule_smiles IS NOT NULL AND binds IN (0, 1)
    """
    return collect_sorted_rows(run_sql(data_dir, query))


def reference_adam(features, labels, weights, learning_rate):
    """Yield ten Adam steps on the focal loss, using complex-step differentiation for the gradient."""

    def loss(weights):
        true_prob = 1 / (1 + np.exp(-(features @ weights) * (2 * labels - 1)))
        return np.mean(-0.25 * (1 - true_prob) ** 2 * np.log(true_prob))

    moment1 = moment2 = 0
    for step in range(1, 11):
        perturbed_weights = weights + 1e-30j * np.eye(len(weights))
        gradient = np.array([loss(w).imag for w in perturbed_weights]) * 1e30
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.999 * moment2 + 0.001 * gradient**2
        rms = np.sqrt(moment2 / (1 - 0.999**step))
        weights = weights - learning_rate * moment1 / (1 - 0.9**step) / (rms + 1e-7)
        yield step - 1, weights.tolist(), float(loss(weights))


def test_fit_token_model_resumes_and_matches_reference(spark, data_dir, tmp_path):
    token_to_id = plain_network.read_token_ids(data_dir)
    expected = []
    for protein in TARGETS:
        if rows := read_measurements(data_dir, "library_train", protein):
            encoded = [plain_network.encode(smiles, token_to_id) for smiles, _ in rows]
            counts = np.array(
                [np.bincount(token_ids, minlength=44) for token_ids in encoded]
            )
            features = (counts - counts.mean(0)) / np.where(
                counts.std(0) > 0, counts.std(0), 1
            )
            features[:, 0] = 1
            steps = reference_adam(
                features, np.array([y for _, y in rows]), np.zeros(44), 0.1
            )
            expected += [(protein, epoch, len(rows), *state) for epoch, *state in steps]
    heads.fit_token_model(spark, data_dir, str(tmp_path), epochs=4)
    assert_rows(
        heads.fit_token_model(spark, data_dir, str(tmp_path)), expected, tolerance=1e-6
    )


def test_finetune_binding_head_resumes_and_matches_reference(spark, tmp_path):
    data_dir, expected = sample_dir("sf0.001"), []
    weights = plain_network.read_weights(data_dir)
    token_to_id = plain_network.read_token_ids(data_dir)
    head_weights = np.append(weights["head.weight"], weights["head.bias"])
    for protein in TARGETS:
        pairs = read_measurements(data_dir, "pair_scores", protein)
        encoded = [
            (plain_network.encode(smiles, token_to_id), label)
            for smiles, label in pairs
        ]
        rows = [
            ([*plain_network.reference_pooled_embedding(ids, weights), 1], y)
            for ids, y in encoded
            if ids.any()
        ]
        steps = reference_adam(*map(np.array, zip(*rows)), head_weights, 0.001)
        expected += [
            (protein, epoch, len(rows), w[:-1], w[-1], loss) for epoch, w, loss in steps
        ]
    heads.finetune_binding_head(spark, data_dir, str(tmp_path), epochs=4)
    resumed_df = heads.finetune_binding_head(spark, data_dir, str(tmp_path))
    assert_rows(resumed_df, expected, tolerance=1e-7)


def make_anticorrelated_measurements(spark, seed, n_proteins, n_molecules):
    """Build synthetic data where half the proteins bind molecules with nitrogen and half bind the rest."""
    rng = np.random.default_rng(seed)
    molecules = ["".join(rng.choice(list("CCCCCOOON"), 7)) for _ in range(n_molecules)]
    rows = [
        (smiles, f"P{n}", ("N" in smiles) ^ n % 2)
        for smiles in molecules
        for n in range(n_proteins)
    ]
    return create_literal_df(
        spark, rows, "molecule_smiles string, protein_name string, binds int"
    )


def test_jointly_fitted_candidates_converge_to_newton_solution(spark):
    rng = np.random.default_rng(0)
    penalties = [0.001, 0.1]
    features = np.column_stack([rng.random((600, 6)) < 0.5, np.ones(600)])
    binds = (rng.random(600) < 0.2 + 0.5 * features[:, 0]).astype(int)
    proteins = np.arange(600) % 2
    rows = [
        (p, np.flatnonzero(x[:-1]), y, False, 2)
        for p, x, y in zip(proteins, features, binds)
    ]
    schema = (
        "protein_no long, fp_bits array<long>, binds long, is_val boolean, count long"
    )
    fits = fit_candidates(
        Shards(create_literal_df(spark, rows, schema), 8), 2, penalties
    )
    for protein, candidates in enumerate(fits):
        x, y = features[proteins == protein], binds[proteins == protein]
        for penalty, candidate in zip(penalties, candidates):
            weights = np.zeros(7)
            l2_matrix = penalty * np.diag([1] * 6 + [0])
            for _ in range(20):
                prob = 1 / (1 + np.exp(-x @ weights))
                hessian = x.T * (prob * (1 - prob)) @ x / len(y) + l2_matrix
                gradient = x.T @ (prob - y) / len(y) + l2_matrix @ weights
                weights -= np.linalg.solve(hessian, gradient)
            assert candidate.weights[[*range(6), -1]] == pytest.approx(
                weights, abs=0.05
            )
            loss = -np.log(abs(1 - y - prob)).mean()
            assert candidate.train_loss == pytest.approx(loss, abs=2e-3)


def test_select_model_by_validation(spark, tmp_path):
    data_dir = sample_dir("sf0.01")
    spark.sparkContext.setJobGroup("selection", "counts the jobs of this test")
    rows = collect_sorted_rows(
        selection.select_model_by_validation(spark, data_dir, str(tmp_path))
    )
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("selection")) < 100
    for protein in TARGETS:
        protein_rows = sorted(row[1:] for row in rows if row[0] == protein)
        (
            candidate_nos,
            n_train,
            n_val,
            train_losses,
            val_losses,
            baselines,
            is_selected,
        ) = zip(*protein_rows)
        n_rows = len(read_measurements(data_dir, "assay_results", protein))
        assert candidate_nos == (1, 2, 3, 4)
        assert (n_val[0], n_train[0] + n_val[0]) == (math.ceil(n_rows / 10), n_rows)
        assert list(train_losses) == sorted(train_losses)
        assert list(is_selected) == [loss == min(val_losses) for loss in val_losses]
        assert min(val_losses) < baselines[0]
        _, metadata = read_checkpoint(spark, f"{tmp_path}/models/{protein}.parquet")
        assert metadata["penalty"] == selection.REG_PARAMS[is_selected.index(True)]
