"""Bounded-error metrics for the scored test pairs, for tables too large to rank frequently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, count, inline, lit, percentile_approx

from bindloom.operators.grouping import with_overall
from bindloom.operators.score_grid import estimate_ranking_metrics, estimate_roc_curves
from bindloom.plans.evaluation.scores import (
    read_scored_pairs,
    read_scored_protein_pairs,
)

SCREENING_PERMILLES = [100, 500, 900, 990, 999]


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate AUROC and average precision to within 0.005, overall and per protein."""
    scored_df = with_overall(read_scored_pairs(spark, data_dir), "protein_name")
    return estimate_ranking_metrics(scored_df, ["protein_name"]).select(
        "protein_name",
        col("n_positive").alias("n_binders"),
        (col("sample_size") - col("n_positive")).alias("n_non_binders"),
        "auroc",
        "auprc",
    )


def approx_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 101-point ROC curve per protein, small enough to log and plot."""
    return estimate_roc_curves(
        read_scored_protein_pairs(spark, data_dir), ["protein_name"]
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score quantiles of each protein's binders and non-binders, for choosing thresholds.

    Each quantile is an observed score whose rank is within about 0.01% of the exact rank.
    """
    fractions = [permille / 1000 for permille in SCREENING_PERMILLES]
    quantiles = arrays_zip(lit(SCREENING_PERMILLES).alias("permille"), "score")
    return (
        read_scored_protein_pairs(spark, data_dir)
        .groupBy("protein_name", "binds")
        .agg(
            count("*").alias("n_rows"),
            percentile_approx("prob", fractions, accuracy=10_000).alias("score"),
        )
        .select("protein_name", "binds", "n_rows", inline(quantiles))
        .select("protein_name", "binds", "permille", "n_rows", "score")
    )
