"""Maintain the current label for each molecule-protein pair."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, when

from bindloom.functions.labels import is_measurement
from bindloom.sources.datasets import read_table
from bindloom.sources.scratch import resolve_output_folder
from bindloom.sources.tables import KeyedTable

PAIR_KEYS = ["molecule_smiles", "protein_name"]


class LabelTable:
    """Table with one row per pair, holding its label and the ``outcome`` of the latest merge."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "molecule_smiles string, protein_name string, binds int, outcome string"
        )
        self.table = KeyedTable(spark, path, schema, PAIR_KEYS)

    def start_from(self, library_df: DataFrame) -> None:
        """Initialise the table with each library pair's last measurement by ``id``."""
        labels_df = (
            library_df.where(is_measurement())
            .groupBy(*PAIR_KEYS)
            .agg(max_by("binds", "id").cast("int").alias("binds"))
        )
        self.table.replace(labels_df.withColumn("outcome", lit("kept")))

    def merge(self, assays_df: DataFrame) -> None:
        """Upsert each pair's latest measurement, breaking timestamp ties in favour of label 1."""
        last_positive_time = F.max(when(col("binds") == 1, col("time_ingested")))
        latest_df = (
            assays_df.where(is_measurement())
            .groupBy(*PAIR_KEYS)
            .agg(
                last_positive_time.eqNullSafe(F.max("time_ingested"))
                .cast("int")
                .alias("measured")
            )
        )
        existing_label = col("binds")
        new_label = col("measured")
        outcome = (
            when(existing_label.isNull(), "inserted")
            .when(new_label.isNull(), "kept")
            .when(existing_label == new_label, "confirmed")
            .otherwise("updated")
        )
        merged_df = self.table.read().join(latest_df, PAIR_KEYS, "full")
        label = coalesce(new_label, existing_label).alias("binds")
        self.table.replace(
            merged_df.select(*PAIR_KEYS, label, outcome.alias("outcome"))
        )


def merge_new_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest assay results into the library labels and return them with each outcome."""
    labels = LabelTable(spark, f"{resolve_output_folder(spark, out_dir)}/labels")
    if labels.table.last_commit() < 0:
        labels.start_from(read_table(spark, data_dir, "library_train"))
    labels.merge(read_table(spark, data_dir, "assay_results"))
    return labels.table.read()
