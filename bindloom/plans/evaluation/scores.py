"""Exact metrics and curves for the scored test pairs.

A row is valid if its label is 0 or 1 and its score is in [0, 1]. A null ``protein_name`` in a
result marks the overall aggregate across all rows.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, row_number, spark_partition_id

from bindloom.functions.classification import is_predicted_binder, confusion_counts
from bindloom.functions.labels import has_valid_label_and_score
from bindloom.functions.losses import focal_loss, log_loss, true_class_prob
from bindloom.operators.grouping import with_overall
from bindloom.operators.ranking import Ranking
from bindloom.sources.datasets import read_table


def read_scored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of ``pair_scores`` that have a valid label and score."""
    return read_table(spark, data_dir, "pair_scores").where(has_valid_label_and_score())


def read_scored_protein_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows of ``pair_scores`` that have a non-null ``protein_name``."""
    return read_scored_pairs(spark, data_dir).where(col("protein_name").isNotNull())


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, overall and per protein; scores above 0.5 predict a binder."""
    binds = col("binds")
    return (
        with_overall(read_scored_pairs(spark, data_dir), "protein_name")
        .groupBy("protein_name")
        .agg(*confusion_counts(binds, 1 - binds, is_predicted_binder("prob")))
    )


def binary_focal_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean log loss and focal loss, overall and per protein."""
    true_prob = true_class_prob("binds", "prob")
    losses_df = read_scored_pairs(spark, data_dir).select(
        "protein_name",
        log_loss(true_prob).alias("plain"),
        focal_loss(true_prob).alias("focal"),
    )
    return (
        with_overall(losses_df, "protein_name")
        .groupBy("protein_name")
        .agg(
            count("*").alias("sample_size"),
            avg("plain").alias("log_loss"),
            avg("focal").alias("focal_loss"),
        )
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall ROC curve, dropping redundant points."""
    return Ranking.of(read_scored_pairs(spark, data_dir)).roc_curve()


def precision_recall_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each protein's precision and recall at every distinct score."""
    ranking = Ranking.of(read_scored_protein_pairs(spark, data_dir), ["protein_name"])
    return ranking.precision_recall_curve()


def best_f1_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold that maximises F1 per protein, and the F1 at the default threshold."""
    return Ranking.of(
        read_scored_protein_pairs(spark, data_dir), ["protein_name"]
    ).best_f1()


def select_top_molecules(scored_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` molecules by score per protein, with a running count of true binders."""
    molecules_df = (
        scored_df.where(col("molecule_smiles").isNotNull())
        .groupBy("protein_name", "molecule_smiles")
        .agg(F.max("prob").alias("prob"), F.max("binds").alias("binds"))
    )
    sort_order = [desc("prob"), "molecule_smiles"]
    # Take the top k within each partition first, so the per-protein ranking sorts only those rows.
    partition_window = Window.partitionBy("task", "protein_name").orderBy(*sort_order)
    protein_window = Window.partitionBy("protein_name").orderBy(*sort_order)
    return (
        molecules_df.withColumn("task", spark_partition_id())
        .withColumn("rank_no", row_number().over(partition_window))
        .where(col("rank_no") <= k)
        .withColumn("rank_no", row_number().over(protein_window))
        .where(col("rank_no") <= k)
        .withColumn("hits", F.sum("binds").over(protein_window))
        .select("protein_name", "rank_no", "molecule_smiles", "prob", "binds", "hits")
    )


def top_scored_molecules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 screening candidates per protein, with a running count of true binders."""
    return select_top_molecules(read_scored_protein_pairs(spark, data_dir), 100)
