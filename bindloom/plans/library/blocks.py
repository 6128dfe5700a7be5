"""Building block usage statistics for the training and test libraries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    avg,
    col,
    count_distinct,
    count_if,
    lit,
    posexplode,
    size,
    when,
)

from bindloom.functions.labels import is_binary
from bindloom.functions.scalars import safe_divide
from bindloom.operators.blocks import distinct_blocks, row_per_block, with_unseen_slots
from bindloom.operators.joins import Lookup
from bindloom.plans.warehouse.audits import compute_positive_ratios
from bindloom.schemas import BLOCK_COLUMNS
from bindloom.sources.datasets import read_table


def block_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every building block with the slots it appears in and its usage counts per library."""
    train_df = read_table(spark, data_dir, "library_train").select(
        *BLOCK_COLUMNS, "molecule_smiles"
    )
    test_df = read_table(spark, data_dir, "library_test").select(*BLOCK_COLUMNS)
    combined_df = train_df.withColumn("is_train", lit(True)).unionByName(
        test_df.withColumn("is_train", lit(False)), allowMissingColumns=True
    )
    blocks = array(*BLOCK_COLUMNS)
    slot = col("place") + 1
    is_first_occurrence = array_position(blocks, col("block_smiles")) == slot
    slot_aggs = [
        F.max(when(slot == slot_no, slot))
        for slot_no in range(1, len(BLOCK_COLUMNS) + 1)
    ]
    return (
        combined_df.select("*", posexplode(blocks).alias("place", "block_smiles"))
        .where(col("block_smiles").isNotNull())
        .groupBy("block_smiles")
        .agg(
            array_compact(array(*slot_aggs)).alias("slots"),
            count_if(col("is_train") & is_first_occurrence).alias("n_train_rows"),
            count_if(~col("is_train") & is_first_occurrence).alias("n_test_rows"),
            count_distinct("molecule_smiles").alias("n_train_molecules"),
        )
    )


def unseen_test_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each test row, return the slots whose blocks do not appear in the training library."""
    train_blocks = distinct_blocks(read_table(spark, data_dir, "library_train"))
    test_df = with_unseen_slots(
        read_table(spark, data_dir, "library_test"), train_blocks
    )
    return test_df.select("id", "unseen_slots", size("unseen_slots").alias("n_unseen"))


def block_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each block's hit rate per protein, and its ``lift`` over that protein's base rate."""
    library_df = read_table(spark, data_dir, "library_train")
    labelled_df = library_df.where(col("protein_name").isNotNull() & is_binary("binds"))
    base_rate_lookup = Lookup(
        labelled_df.groupBy("protein_name").agg(avg("binds").alias("base_rate"))
    )
    hit_rates_df = compute_positive_ratios(
        row_per_block(labelled_df), "block_smiles", "protein_name"
    )
    return (
        base_rate_lookup.attach(hit_rates_df, ["protein_name"])
        .withColumn("lift", safe_divide("positive_ratio", "base_rate"))
        .drop("base_rate")
    )
