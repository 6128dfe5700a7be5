"""Tokenisation of molecules, and encoding and decoding of token id sequences."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    get,
    greatest,
    lit,
    size,
    transform,
    when,
)

from bindloom.functions.tokens import (
    MASK_ID,
    padding_mask,
    count_skipped_characters,
    tokenize,
)
from bindloom.operators.joins import distinct_values
from bindloom.operators.parallel import repartition_aggregated, ensure_scan_parallelism
from bindloom.operators.sequences import decoded, with_token_ids
from bindloom.plans.library.training_table import Sources
from bindloom.schemas import SEQUENCE_LENGTH
from bindloom.sources.datasets import read_table
from bindloom.sources.vocabulary import Vocabulary

# Sentinel value for unmasked positions in a logged ``targets`` array.
UNMASKED_TARGET = -1


def _truncated_token_count(length: Column) -> Column:
    return greatest(length - SEQUENCE_LENGTH, lit(0))


def tokenize_molecules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise each distinct training molecule and count the characters the tokeniser skipped."""
    molecules_df = distinct_values(
        read_table(spark, data_dir, "library_train"), "molecule_smiles"
    )
    return molecules_df.withColumn("tokens", tokenize("molecule_smiles")).withColumns(
        {
            "n_tokens": size("tokens"),
            "n_distinct": size(array_distinct("tokens")),
            "n_skipped": count_skipped_characters("molecule_smiles", "tokens"),
        }
    )


def encode_test_molecules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each test row as model input: token ids, padding mask and truncated token count."""
    test_df = ensure_scan_parallelism(
        read_table(spark, data_dir, "library_test").select("id", "molecule_smiles")
    )
    return with_token_ids(
        test_df, "molecule_smiles", Vocabulary.from_table(spark, data_dir)
    ).select(
        "id",
        "token_ids",
        padding_mask("token_ids").alias("padding_mask"),
        _truncated_token_count(size(tokenize("molecule_smiles"))).alias("n_cut"),
    )


def decode_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the logged token ids into the original SMILES and the masked model input."""
    masked_ids = transform(
        "token_ids",
        lambda token_id, i: when(
            get("targets", i) != UNMASKED_TARGET, MASK_ID
        ).otherwise(token_id),
    )
    outputs_df = read_table(spark, data_dir, "token_scores")
    id_cols = {"smiles": col("token_ids"), "masked_smiles": masked_ids}
    return decoded(
        outputs_df, "sample_id", Vocabulary.from_table(spark, data_dir), **id_cols
    )


def sequence_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile token counts per source, with truncation and padding at the fixed sequence length.

    Percentiles are exact, computed from a histogram with one row per distinct length.
    """
    grouped_molecules = (
        Sources.from_tables(spark, data_dir).molecule_rows().groupBy("origin", "smiles")
    )
    length, n_rows = col("length"), col("count")
    origin_window = Window.partitionBy("origin")
    histogram_df = (
        repartition_aggregated(grouped_molecules.count(), "smiles")
        .groupBy("origin", size(tokenize("smiles")).alias("length"))
        .agg(F.sum(n_rows).alias("count"))
        .withColumn("up_to", F.sum(n_rows).over(origin_window.orderBy(length)))
        .withColumn("total", F.sum(n_rows).over(origin_window))
    )

    def percentile(percent: int) -> Column:
        return F.min(when(100 * col("up_to") >= percent * col("total"), length))

    padding_length = greatest(SEQUENCE_LENGTH - length, lit(0))
    return histogram_df.groupBy("origin").agg(
        F.sum(n_rows).alias("n_rows"),
        (F.sum(n_rows * length) / F.sum(n_rows)).alias("mean_length"),
        percentile(50).alias("median_length"),
        percentile(99).alias("p99_length"),
        F.max(length).alias("max_length"),
        F.sum(when(length > SEQUENCE_LENGTH, n_rows).otherwise(0)).alias("n_truncated"),
        F.sum(n_rows * _truncated_token_count(length)).alias("tokens_cut"),
        (F.sum(n_rows * padding_length) / (SEQUENCE_LENGTH * F.sum(n_rows))).alias(
            "padding_share"
        ),
    )
