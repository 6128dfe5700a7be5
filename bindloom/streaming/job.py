"""Shared utilities for streaming jobs: sources, triggers and exactly-once commits."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from bindloom.schemas import TABLE_SCHEMAS
from bindloom.session import clone_session
from bindloom.settings import StreamSettings
from bindloom.sources.scratch import short_lived_frames
from bindloom.sources.tables import AppendTable, KeyedTable

# By default, Spark skips files a week older than the newest. Raise the limit to accept late files.
_FILE_SOURCE_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_CONF = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_table_stream(
    spark: SparkSession,
    input_dir: str,
    table: str,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Stream Parquet files recursively from ``input_dir`` using the schema of ``table``.

    The stream runs in a cloned session, so its ``settings`` do not affect other jobs.
    """
    conf = dict(_ROCKSDB_STATE_CONF) if settings.state_on_disk else {}
    if settings.state_partitions:
        conf["spark.sql.shuffle.partitions"] = str(settings.state_partitions)
    reader = (
        clone_session(spark, conf)
        .readStream.schema(TABLE_SCHEMAS[table])
        .options(**_FILE_SOURCE_OPTIONS)
    )
    return reader.option("maxBytesPerTrigger", settings.max_batch_bytes).parquet(
        input_dir
    )


@dataclass(frozen=True)
class StreamJob:
    """A checkpointed stream writer and a ``result`` function that reads its output table."""

    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query and run it in the background until stopped."""
        return self.writer.trigger(processingTime=interval).start()

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.writer.trigger(availableNow=True).start().awaitTermination()


def build_commit_job(
    stream_df: DataFrame,
    job_dir: str,
    table: AppendTable | KeyedTable,
    commit: Callable[[DataFrame], object],
) -> StreamJob:
    """Build a job that writes each micro-batch to ``table`` by calling ``commit``.

    This stream must be the table's only writer. Micro-batch n maps to commit n, so replaying a
    batch after a crash is idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.last_commit():
            with short_lived_frames(table.spark):
                commit(batch_df)
        else:
            # Already committed, but the batch must still be consumed to update the state store.
            batch_df.write.format("noop").mode("append").save()

    writer = stream_df.writeStream.option("checkpointLocation", f"{job_dir}/progress")
    return StreamJob(
        writer.outputMode("update").foreachBatch(process_batch), table.read
    )


def build_aggregation_job(
    agg_df: DataFrame,
    keys: list[str],
    job_dir: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamJob:
    """Build a job that upserts a streaming aggregate into ``job_dir/table`` after ``transform``.

    Aggregates are kept in Spark's state store, and each micro-batch writes only the updated rows.
    """
    schema = transform(agg_df).schema.toNullable().toDDL()
    table = KeyedTable(agg_df.sparkSession, f"{job_dir}/table", schema, keys)
    return build_commit_job(
        agg_df, job_dir, table, lambda df: table.upsert(transform(df))
    )
