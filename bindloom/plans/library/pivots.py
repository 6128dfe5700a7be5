"""Pivots of the libraries to one row per molecule, and data quality checks for those pivots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from bindloom.operators.reshape import (
    MOLECULE_KEY,
    cell_problems,
    pivot_labels,
    pivot_proteins,
)
from bindloom.schemas import TARGETS
from bindloom.sources.datasets import read_table


def pivot_train_labels(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Pivot the training library to one row per molecule, with a label column per protein.

    A label is null if its measurements are missing or conflict; ``strict`` fails on any duplicate.
    """
    wide_df = pivot_labels(read_table(spark, data_dir, "library_train"), strict=strict)
    return wide_df.select(
        *MOLECULE_KEY, *[col(target).alias(target.lower()) for target in TARGETS]
    )


def pivot_test_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot to one row per test molecule with each protein's lowest id, to map predictions back."""
    wide_df = pivot_proteins(read_table(spark, data_dir, "library_test"), "id", F.min)
    id_cols = [col(target).alias(f"{target.lower()}_id") for target in TARGETS]
    return wide_df.select(*MOLECULE_KEY, *id_cols, "n_rows")


def pivot_cell_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the training pivot cells that are missing, conflicting, duplicated or unlabelled."""
    return cell_problems(read_table(spark, data_dir, "library_train"))
