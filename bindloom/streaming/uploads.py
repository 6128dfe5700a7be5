"""Streaming jobs that track and ingest uploads from arrival events or by polling directories."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, inline, lit

from bindloom.functions.events import announced_file, awaits_loading
from bindloom.operators.tasks import ship_package
from bindloom.plans.ingestion.loader import Load, UploadLoader
from bindloom.settings import IngestSettings
from bindloom.sources.object_store import FILE_KEY
from bindloom.sources.upload_listing import stream_pending_uploads
from bindloom.streaming.job import StreamJob, build_aggregation_job


def build_upload_queue_job(
    events_df: DataFrame, job_dir: str, settings: IngestSettings | None = None
) -> StreamJob:
    """Build a job that deduplicates at-least-once arrival events into one row per uploaded file.

    Events can be redelivered at any time, so no watermark is used to evict event ids from state.
    """
    parsed_df = events_df.select(
        "event_id", "event_time", inline(announced_file("payload"))
    )
    deliveries_df = parsed_df.where(awaits_loading(settings or IngestSettings()))
    deduplicated_df = deliveries_df.dropDuplicates(["event_id"])
    queue_df = (
        deliveries_df.withColumn("is_delivery", lit(True))
        .union(deduplicated_df.withColumn("is_delivery", lit(False)))
        .groupBy(FILE_KEY)
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            count_if(~col("is_delivery")).alias("n_events"),
            count_if("is_delivery").alias("n_deliveries"),
        )
    )
    return build_aggregation_job(queue_df, FILE_KEY, job_dir)


def _build_load_job(
    stream_df: DataFrame,
    ingest: Callable[[DataFrame], Load],
    loader: UploadLoader,
    checkpoint_dir: str,
) -> StreamJob:
    """Build a job that calls ``ingest`` on each micro-batch.

    Replays are idempotent because the loader first archives any files it has already committed.
    """
    # Ship the package up front: files added inside a micro-batch are scoped to that stream.
    ship_package(loader.spark)
    writer = stream_df.writeStream.foreachBatch(lambda batch_df, _: ingest(batch_df))
    return StreamJob(
        writer.option("checkpointLocation", checkpoint_dir), loader.table.read
    )


def build_event_ingest_job(
    events_df: DataFrame, loader: UploadLoader, checkpoint_dir: str
) -> StreamJob:
    """Build a job that loads and archives the file referenced by each event, if it still exists.

    Loading moves a file out of its inbox, so duplicate events are no-ops, while a re-upload to the
    same path is loaded normally. The stream is stateless. Rejected files stay in the inbox, with
    the reasons recorded in ``loader.rejections``.
    """
    return _build_load_job(events_df, loader.ingest_announced, loader, checkpoint_dir)


def build_polling_ingest_job(
    loader: UploadLoader, checkpoint_dir: str, inboxes: Sequence[str] = ()
) -> StreamJob:
    """Build a job that polls ``inboxes`` and loads and archives each upload, including re-uploads.

    ``inboxes`` defaults to all buckets except the archive. Each trigger lists their upload
    directories, so prefer event-driven ingestion for large backlogs. A rejected file stays in the
    inbox and is retried once it is replaced.
    """
    files_df = stream_pending_uploads(
        loader.spark, loader.store, loader.settings, inboxes
    )
    return _build_load_job(files_df, loader.ingest_unread, loader, checkpoint_dir)
