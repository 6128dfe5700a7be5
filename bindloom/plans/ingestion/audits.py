"""Dry-run audits of file and event ingestion, based on a snapshot table of the object store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline_outer, struct, when

from bindloom.functions.events import announced_file, in_archive, in_upload_folder
from bindloom.operators.joins import salted_join
from bindloom.operators.uploads import file_verdicts, snapshot_records
from bindloom.schemas import ASSAY_COLUMNS
from bindloom.settings import IngestSettings
from bindloom.sources.datasets import read_table
from bindloom.sources.object_store import FILE_KEY
from bindloom.sources.scratch import materialize


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the format, columns and labels of every stored file, and count its records."""
    files_df, records_df = snapshot_records(
        read_table(spark, data_dir, "upload_files"), ASSAY_COLUMNS
    )
    return file_verdicts(files_df, records_df, ASSAY_COLUMNS)


def classify_events(
    deliveries_df: DataFrame, validation_df: DataFrame, settings: IngestSettings
) -> DataFrame:
    """Assign each event an ``outcome``. Only the earliest event for a valid file loads it."""
    arrival_order = struct("event_time", "event_id")
    events_df = materialize(
        deliveries_df.groupBy("event_id", "event_time", "payload")
        .agg(count("*").alias("n_deliveries"))
        .select(
            "event_id",
            "event_time",
            "n_deliveries",
            inline_outer(announced_file("payload")),
        )
    )
    files_df = (
        events_df.groupBy(FILE_KEY)
        .agg(F.min(arrival_order).alias("first"))
        .join(validation_df, FILE_KEY)
    )
    outcome = (
        when(col("file_name").isNull(), "bad_payload")
        .when(~in_upload_folder(settings), "other_folder")
        .when(in_archive(settings), "in_archive")
        .when(col("verdict").isNull(), "missing")
        .when(col("verdict") != "ok", "rejected")
        .when(arrival_order > col("first"), "duplicate")
        .otherwise("loaded")
    )
    return salted_join(events_df, files_df, FILE_KEY).select(
        "event_id", "n_deliveries", *FILE_KEY, outcome.alias("outcome")
    )


def triage_upload_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each upload event as loaded, rejected, or skipped with a reason."""
    deliveries_df = read_table(spark, data_dir, "upload_events")
    return classify_events(
        deliveries_df, validate_uploads(spark, data_dir), IngestSettings()
    )
