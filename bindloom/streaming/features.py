"""Streaming jobs that encode and score molecules using the same code as training."""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by

from bindloom.models.network import Network
from bindloom.operators.sequences import with_token_ids
from bindloom.operators.tasks import map_batches
from bindloom.plans.warehouse.prepare import complete_rows
from bindloom.schemas import ASSAY_COLUMNS
from bindloom.sources.storage import Location, write_json
from bindloom.sources.tables import AppendTable
from bindloom.sources.vocabulary import Vocabulary
from bindloom.streaming.job import StreamJob, build_commit_job, build_aggregation_job


def build_assay_encoding_job(
    assays_df: DataFrame, vocabulary: Vocabulary, job_dir: str
) -> StreamJob:
    """Build a job that appends complete assay rows and their ``token_ids`` to ``job_dir/table``."""
    complete_df = complete_rows(assays_df).select(*ASSAY_COLUMNS, "time_ingested")
    schema = f"{complete_df.schema.toDDL()}, token_ids array<int>"
    table = AppendTable(assays_df.sparkSession, f"{job_dir}/table", schema)

    def append_batch(batch_df: DataFrame) -> None:
        table.append(with_token_ids(batch_df, "molecule_smiles", vocabulary))

    return build_commit_job(complete_df, job_dir, table, append_batch)


def _distinct_by_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (pa.record_batch([batch[0].unique()], batch.schema) for batch in batches)


def _get_or_create_model_version(
    spark: SparkSession, models_dir: str, network: Network
) -> int:
    """Return the latest version in ``models_dir``, registering a new one if the network changed."""
    record = {"digest": network.digest()}
    latest = sum(name.endswith(".json") for name in Location(spark, models_dir).names())
    if (
        latest
        and json.loads(Location(spark, f"{models_dir}/{latest}.json").read_bytes())
        == record
    ):
        return latest
    write_json(spark, f"{models_dir}/{latest + 1}.json", record)
    return latest + 1


def build_prediction_job(
    requests_df: DataFrame, network: Network, job_dir: str
) -> StreamJob:
    """Build a job that maintains each molecule's prediction, request count and minimum id.

    Inference runs once per molecule, on its first request. The prediction is then kept in the
    state store with the molecule's aggregates.

    The job can be restarted with a different network. The aggregates carry over, and each molecule
    is rescored on its next request. ``model_no`` is the 1-based version in ``job_dir/models`` of
    the network that produced the row's prediction.
    """
    spark = requests_df.sparkSession
    key = "molecule_smiles"
    valid_df = requests_df.where(col(key).isNotNull()).select(
        key, "id", lit(1).alias("request")
    )
    # Deduplicate map-side to avoid skew: streaming dropDuplicates only runs after the shuffle.
    molecules_df = map_batches(
        valid_df.select(key), _distinct_by_batch, f"{key} string"
    )
    version = lit(_get_or_create_model_version(spark, f"{job_dir}/models", network))
    unscored_df = molecules_df.withColumn("model_no", version).dropDuplicates(
        [key, "model_no"]
    )
    predictions_df = unscored_df.withColumn("prob", network.probability(spark, key))
    agg_df = (
        valid_df.unionByName(predictions_df, allowMissingColumns=True)
        .groupBy(key)
        .agg(
            count("request").alias("n_requests"),
            F.min("id").alias("first_id"),
            max_by("prob", "model_no").alias("prob"),
            F.max("model_no").alias("model_no"),
        )
    )
    return build_aggregation_job(agg_df, [key], job_dir)
