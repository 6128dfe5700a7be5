"""Per-protein model selection for regularised fingerprint classifiers on a validation split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    inline,
    lit,
    struct,
    when,
)

from bindloom.functions.labels import is_measurement
from bindloom.functions.losses import clip_prob, log_loss
from bindloom.functions.scalars import safe_divide
from bindloom.models.regularized import fit_candidates
from bindloom.models.shards import Shards
from bindloom.operators.molecules import with_ngram_fingerprint
from bindloom.operators.parallel import repartition_aggregated, estimate_task_count
from bindloom.operators.random_order import with_random_key
from bindloom.operators.split import mark_share
from bindloom.schemas import ASSAY_COLUMNS, TARGETS
from bindloom.sources.datasets import read_table, create_literal_df
from bindloom.sources.scratch import materialize, resolve_output_folder
from bindloom.sources.tensors import write_checkpoint

REG_PARAMS = (0.001, 0.01, 0.1, 1.0)

_STRATUM_KEYS = ["protein_name", "is_val", "binds"]
_RESULT_SCHEMA = (
    "protein_name string, candidate_no int, n_train bigint, n_val bigint, "
    "train_loss double, val_loss double, baseline_loss double, chosen boolean"
)


def _build_weighted_examples(
    measurements_df: DataFrame, val_share: float, seed: int
) -> DataFrame:
    """Aggregate duplicate rows within each split into one example weighted by ``count``."""
    split_df = mark_share(
        with_random_key(measurements_df, seed), "is_val", val_share, ["protein_name"]
    )
    counts_df = split_df.groupBy("molecule_smiles", *_STRATUM_KEYS).count()
    # Collect each molecule's strata (at most four per protein) so it is fingerprinted only once.
    strata = collect_list(struct(*_STRATUM_KEYS, "count")).alias("cells")
    molecules_df = repartition_aggregated(
        counts_df.groupBy("molecule_smiles").agg(strata), "molecule_smiles"
    )
    fingerprints_df = with_ngram_fingerprint(molecules_df, "molecule_smiles")
    materialized_df = materialize(fingerprints_df.select("fp_bits", "cells"))
    return materialized_df.select("fp_bits", inline("cells"))


def _compute_baselines(examples_df: DataFrame) -> DataFrame:
    """Compute split sizes and the constant-prediction loss for each protein with both classes."""

    def split_sum(value: Column, is_val: bool) -> Column:
        return F.sum(when(col("is_val") == is_val, value))

    n_rows = col("count")
    n_binders = col("count") * col("binds")
    prior = clip_prob(
        safe_divide(split_sum(n_binders, False), split_sum(n_rows, False))
    )
    val_pos_ratio = safe_divide(split_sum(n_binders, True), split_sum(n_rows, True))
    return (
        examples_df.groupBy("protein_name")
        .agg(
            split_sum(n_rows, False).alias("n_train"),
            split_sum(n_rows, True).alias("n_val"),
            (
                val_pos_ratio * log_loss(prior)
                + (1 - val_pos_ratio) * log_loss(1 - prior)
            ).alias("loss"),
            (F.min("binds") < F.max("binds")).alias("has_both"),
        )
        .where("has_both")
        .drop("has_both")
    )


def select_model_by_validation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    val_share: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Fit a logistic regression per protein and penalty, and save each protein's best model.

    Returns every candidate's losses and the baseline loss of always predicting the class prior.
    """
    folder = resolve_output_folder(spark, out_dir)
    assays_df = read_table(spark, data_dir, "assay_results").select(*ASSAY_COLUMNS)
    measurements_df = assays_df.where(
        is_measurement() & col("protein_name").isin(*TARGETS)
    )
    examples_df = _build_weighted_examples(measurements_df, val_share, seed)
    protein_no = array_position(lit(list(TARGETS)), col("protein_name")) - 1
    indexed_df = examples_df.withColumn("protein_no", protein_no).drop("protein_name")
    fits = fit_candidates(
        Shards(indexed_df, estimate_task_count(examples_df)), len(TARGETS), REG_PARAMS
    )

    rows = []
    for protein, n_train, n_val, baseline_loss in _compute_baselines(
        examples_df
    ).collect():
        candidates = fits[TARGETS.index(protein)]
        best_idx = min(range(len(candidates)), key=lambda idx: candidates[idx].val_loss)
        weights = candidates[best_idx].weights
        path = f"{folder}/models/{protein}.parquet"
        model = {"weight": weights[:-1], "bias": weights[-1:]}
        write_checkpoint(spark, path, model, {"penalty": REG_PARAMS[best_idx]})
        rows += [
            (protein, idx + 1, n_train, n_val, *losses, baseline_loss, idx == best_idx)
            for idx, (_, *losses) in enumerate(candidates)
        ]
    return create_literal_df(spark, rows, _RESULT_SCHEMA)
