"""Persistent mapping from protein and molecule strings to integer surrogate keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from bindloom.operators.joins import Lookup, salted_join
from bindloom.operators.ordering import Ordered
from bindloom.operators.random_order import (
    RANDOM_KEY,
    random_key_bucket,
    with_random_key,
)
from bindloom.sources.datasets import read_table, write_dataset
from bindloom.sources.scratch import resolve_output_folder
from bindloom.sources.tables import AppendTable

ENTITY_COLUMNS = {"protein": "protein_name", "molecule": "molecule_smiles"}


class IdMapping:
    """Append-only id mapping. Ids are contiguous from 0 within each kind and never change."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "kind string, text_value string, first_batch int, mapped_id bigint"
        self.table = AppendTable(spark, path, schema)

    def extend(self, assays_df: DataFrame) -> int:
        """Assign the next ids to unmapped strings in batch order and return the number added."""
        existing_df = self.table.read()
        unmapped_df = (
            assays_df.withColumnsRenamed(
                {column: kind for kind, column in ENTITY_COLUMNS.items()}
            )
            .unpivot("experimental_batch", list(ENTITY_COLUMNS), "kind", "text_value")
            .where(col("text_value").isNotNull())
            .groupBy("kind", "text_value")
            .agg(F.min("experimental_batch").alias("first_batch"))
            .join(existing_df, ["kind", "text_value"], "left_anti")
        )
        bucket = struct(
            "first_batch", random_key_bucket(assays_df.sparkSession).alias("range")
        )
        keyed_df = with_random_key(unmapped_df, seed=0, key=["text_value"])
        ordered = Ordered.of(
            keyed_df, ["kind"], bucket, col(RANDOM_KEY), col("text_value")
        )

        id_counts = dict(existing_df.groupBy("kind").count().collect())
        next_id = coalesce(
            *[when(col("kind") == k, id_counts.get(k, 0)) for k in ENTITY_COLUMNS]
        )
        mapped_id = (next_id + col("place") - 1).alias("mapped_id")
        return self.table.append(
            ordered.numbered("place").select(*unmapped_df.columns, mapped_id)
        )

    def _ids(self, kind: str) -> DataFrame:
        mapping_df = self.table.read().where(col("kind") == kind)
        return mapping_df.select("text_value", "mapped_id").toDF(
            ENTITY_COLUMNS[kind], f"{kind}_id"
        )

    def encode(self, assays_df: DataFrame) -> DataFrame:
        """Replace the protein and molecule strings with ``protein_id`` and ``molecule_id``."""
        joined_df = salted_join(assays_df, self._ids("molecule"), ["molecule_smiles"])
        return (
            Lookup(self._ids("protein"))
            .attach(joined_df, ["protein_name"])
            .drop(*ENTITY_COLUMNS.values())
        )


def upsert_id_mapping(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the id mapping, write the integer-encoded assay rows and return the mapping.

    Backfills earlier batches in one run, then maps the latest batch as an incremental load.
    """
    folder = resolve_output_folder(spark, out_dir)
    assays_df = read_table(spark, data_dir, "assay_results")
    mapping = IdMapping(spark, f"{folder}/id_mapping")
    latest_batch = assays_df.agg(F.max("experimental_batch")).first()[0]
    mapping.extend(assays_df.where(col("experimental_batch") < latest_batch))
    mapping.extend(assays_df.where(col("experimental_batch") == latest_batch))
    write_dataset(mapping.encode(assays_df), f"{folder}/assays_by_id.parquet")
    return mapping.table.read()
