"""Error analysis: ranking metrics by building block and by building block novelty."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, size, struct, xxhash64

from bindloom.operators.blocks import distinct_blocks, row_per_block, with_unseen_slots
from bindloom.operators.joins import salted_join
from bindloom.operators.ranking import Ranking
from bindloom.plans.evaluation.scores import read_scored_protein_pairs
from bindloom.schemas import BLOCK_COLUMNS
from bindloom.sources.datasets import read_table


def _compute_ranking_metrics(
    df: DataFrame, group_cols: Sequence[str], scored_df: DataFrame
) -> DataFrame:
    metrics_df = Ranking.of(df, group_cols, ranges_from=scored_df).metrics()
    n_binders = col("n_positive").alias("n_binders")
    return metrics_df.select(*group_cols, "sample_size", n_binders, "auroc", "auprc")


def get_molecule_blocks(test_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Return each molecule's blocks from its first test row, or else its first training row."""
    columns = ["molecule_smiles", "id", *BLOCK_COLUMNS]
    combined_df = test_df.select(*columns, lit(0).alias("source")).unionByName(
        train_df.select(*columns, lit(1).alias("source"))
    )
    # Aggregating strings forces a sort-based aggregate; a leading hash key keeps the sort cheap.
    return (
        combined_df.where(col("molecule_smiles").isNotNull())
        .groupBy(xxhash64("molecule_smiles"), "molecule_smiles")
        .agg(F.min(struct("source", "id", *BLOCK_COLUMNS)).alias("first"))
        .select("molecule_smiles", *[f"first.{column}" for column in BLOCK_COLUMNS])
    )


def metrics_by_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUROC and average precision for each building block and protein."""
    scored_df = read_scored_protein_pairs(spark, data_dir)
    blocks_df = get_molecule_blocks(
        read_table(spark, data_dir, "library_test"),
        read_table(spark, data_dir, "library_train"),
    )
    block_scores_df = row_per_block(
        salted_join(scored_df, blocks_df, ["molecule_smiles"], "inner")
    )
    return _compute_ranking_metrics(
        block_scores_df, ["block_smiles", "protein_name"], scored_df
    )


def metrics_by_block_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUROC and average precision by protein and number of blocks unseen in training."""
    scored_df = read_scored_protein_pairs(spark, data_dir)
    train_blocks = distinct_blocks(read_table(spark, data_dir, "library_train"))
    novelty_df = (
        with_unseen_slots(read_table(spark, data_dir, "library_test"), train_blocks)
        .where(col("molecule_smiles").isNotNull())
        .groupBy("molecule_smiles")
        .agg(min_by(size("unseen_slots"), "id").alias("n_unseen"))
    )
    joined_df = salted_join(scored_df, novelty_df, ["molecule_smiles"], "inner")
    return _compute_ranking_metrics(joined_df, ["protein_name", "n_unseen"], scored_df)
