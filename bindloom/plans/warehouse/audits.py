"""Profiling and data quality checks for the append-only assay table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    struct,
    when,
    xxhash64,
)

from bindloom.functions.labels import is_measurement
from bindloom.functions.scalars import safe_divide, row_hash
from bindloom.operators.grouping import with_overall
from bindloom.operators.joins import salted_join
from bindloom.schemas import ASSAY_COLUMNS
from bindloom.sources.datasets import read_table
from bindloom.sources.scratch import materialize

BATCH_COLUMN = "experimental_batch"

# 2**14 registers give distinct counts a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def compute_positive_ratios(measurements_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``sample_size``, ``n_binders`` and ``positive_ratio`` per group from 0/1 labels."""
    return (
        measurements_df.groupBy(*group_cols)
        .agg(count("*").alias("sample_size"), F.sum("binds").alias("n_binders"))
        .withColumn("positive_ratio", safe_divide("n_binders", "sample_size"))
    )


def binder_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid measurement counts and class ratios, per protein and overall (null protein)."""
    measurements_df = read_table(spark, data_dir, "assay_results").where(
        is_measurement()
    )
    ratios_df = compute_positive_ratios(
        with_overall(measurements_df, "protein_name"), "protein_name"
    )
    return ratios_df.withColumn("negative_ratio", 1 - col("positive_ratio"))


def batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each batch: data added, rows that preprocessing would drop, and positive ratio."""
    assays_df = read_table(spark, data_dir, "assay_results")
    is_incomplete = greatest(*[col(column).isNull() for column in ASSAY_COLUMNS])
    row_stats_df = assays_df.groupBy(BATCH_COLUMN).agg(
        count_distinct("time_ingested").alias("n_loads"),
        F.min("time_ingested").alias("first_ingested"),
        F.max("time_ingested").alias("last_ingested"),
        count("*").alias("n_rows"),
        count_if(is_incomplete).alias("n_dropped"),
        avg(when(is_measurement(), col("binds"))).alias("positive_ratio"),
    )
    # Grouping sets find both a molecule's batches and its first batch in a single shuffle.
    is_first_seen = col("is_debut") == 1
    molecule_stats_df = (
        assays_df.where(col("molecule_smiles").isNotNull())
        .groupingSets(
            [["molecule_smiles", BATCH_COLUMN], ["molecule_smiles"]],
            "molecule_smiles",
            BATCH_COLUMN,
        )
        .agg(
            F.min(BATCH_COLUMN).alias("batch"), grouping(BATCH_COLUMN).alias("is_debut")
        )
        .groupBy(col("batch").alias(BATCH_COLUMN))
        .agg(
            count_if(~is_first_seen).alias("n_molecules"),
            count_if(is_first_seen).alias("n_new_molecules"),
        )
    )
    count_cols = ["n_molecules", "n_new_molecules"]
    return (
        row_stats_df.join(molecule_stats_df, BATCH_COLUMN, "left")
        .fillna(0, count_cols)
        .select(
            *row_stats_df.drop("positive_ratio").columns, *count_cols, "positive_ratio"
        )
    )


def conflicting_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the molecule-protein pairs labelled as both binder and non-binder."""
    return (
        read_table(spark, data_dir, "assay_results")
        .where(is_measurement())
        .groupBy("molecule_smiles", "protein_name")
        .agg(
            F.sum("binds").alias("n_binder"),
            F.sum(1 - col("binds")).alias("n_non_binder"),
            count_distinct(BATCH_COLUMN).alias("n_batches"),
            F.min("time_ingested").alias("first_ingested"),
            F.max("time_ingested").alias("last_ingested"),
        )
        .where((col("n_binder") > 0) & (col("n_non_binder") > 0))
    )


def repeated_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loads that duplicate an earlier load of the same batch, for example after a retry.

    A load is the set of rows with the same batch and ingestion time. Loads are compared by row
    count and two order-independent checksums, each the sum of an independent 64-bit row hash.
    """
    checksums = [
        F.sum(row_hash(seed, *ASSAY_COLUMNS).cast("decimal(28,0)")).alias(
            f"digest{seed}"
        )
        for seed in (1, 2)
    ]
    loads_df = materialize(
        read_table(spark, data_dir, "assay_results")
        .groupBy(BATCH_COLUMN, "time_ingested")
        .agg(
            struct(BATCH_COLUMN, count("*").alias("n_rows"), *checksums).alias(
                "content"
            )
        )
    )
    first_loads_df = loads_df.groupBy("content").agg(
        F.min("time_ingested").alias("first_ingested")
    )
    return (
        salted_join(loads_df, first_loads_df, ["content"])
        .where(col("time_ingested") > col("first_ingested"))
        .select(BATCH_COLUMN, "time_ingested", "first_ingested", "content.n_rows")
    )


def approx_distinct_molecules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct molecules for each protein, per batch and cumulatively.

    Builds one HyperLogLog sketch per protein and batch, then merges them for the running count.
    """
    cumulative_window = Window.partitionBy("protein_name").orderBy(BATCH_COLUMN)
    # Hash the values first, because the sketch would otherwise ignore empty strings.
    sketch = hll_sketch_agg(xxhash64("molecule_smiles"), _HLL_LG_CONFIG_K)
    return (
        read_table(spark, data_dir, "assay_results")
        .where(col("molecule_smiles").isNotNull() & col("protein_name").isNotNull())
        .groupBy("protein_name", BATCH_COLUMN)
        .agg(count("*").alias("n_rows"), sketch.alias("sketch"))
        .select(
            "protein_name",
            BATCH_COLUMN,
            "n_rows",
            hll_sketch_estimate("sketch").alias("n_molecules"),
            hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
                "n_molecules_so_far"
            ),
        )
    )
