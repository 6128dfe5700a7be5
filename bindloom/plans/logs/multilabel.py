"""Metrics and losses for the three-label model, where labels may be unknown."""

from pyspark.sql import DataFrame, SparkSession

from bindloom.operators import label_outputs
from bindloom.schemas import TARGETS
from bindloom.sources.datasets import read_table

N_LABELS = len(TARGETS)


def multilabel_auroc_row_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-label and mean AUROC over fully labelled samples."""
    labelled_df = label_outputs.fully_labelled(
        read_table(spark, data_dir, "label_scores"), N_LABELS
    )
    auroc_df = label_outputs.label_auroc(labelled_df, N_LABELS)
    return auroc_df.withColumnRenamed("sample_size", "n_samples")


def multilabel_auroc_cell_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-label and pooled (-1) AUROC, including partially labelled samples."""
    scores_df = read_table(spark, data_dir, "label_scores")
    auroc_df = label_outputs.label_auroc(scores_df, N_LABELS, pooled=True)
    return auroc_df.withColumnRenamed("sample_size", "n_cells")


def label_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mini-batch class frequencies and balanced weights, per label and pooled (-1)."""
    return label_outputs.label_weights(
        read_table(spark, data_dir, "label_scores"), N_LABELS
    )


def multilabel_focal_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mini-batch focal loss with per-label class weights, averaged over samples."""
    return label_outputs.macro_focal_loss(
        read_table(spark, data_dir, "label_scores"), N_LABELS
    )


def multilabel_focal_micro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mini-batch focal loss with pooled class weights, averaged over known labels."""
    return label_outputs.micro_focal_loss(read_table(spark, data_dir, "label_scores"))
