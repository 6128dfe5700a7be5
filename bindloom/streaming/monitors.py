"""Streaming aggregations for monitoring incoming assays and scores.

These jobs use no watermark because late rows must always be counted. State is one row per day and
protein, or per unknown token, so it does not grow with the number of input rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, array_remove, col, count, explode, size

from bindloom.functions import classification
from bindloom.functions.labels import is_measurement, has_valid_label_and_score
from bindloom.functions.scalars import complex_literal, utc_date
from bindloom.functions.tokens import tokenize
from bindloom.plans.warehouse.audits import compute_positive_ratios
from bindloom.sources.vocabulary import Vocabulary
from bindloom.streaming.job import StreamJob, build_aggregation_job


def build_daily_binder_ratios_job(assays_df: DataFrame, job_dir: str) -> StreamJob:
    """Build a job tracking measurements, binders and binder ratio per UTC load date and protein."""
    keys = ["load_day", "protein_name"]
    measurements_df = assays_df.where(is_measurement()).withColumn(
        "load_day", utc_date("time_ingested")
    )
    return build_aggregation_job(
        compute_positive_ratios(measurements_df, *keys), keys, job_dir
    )


def build_daily_confusion_metrics_job(scores_df: DataFrame, job_dir: str) -> StreamJob:
    """Build a job tracking the confusion matrix, F1 and MCC per UTC scoring date and protein."""
    label = col("binds")
    prediction = classification.is_predicted_binder("prob")
    metrics_df = (
        scores_df.where(has_valid_label_and_score() & col("protein_name").isNotNull())
        .groupBy(utc_date("scored_at").alias("score_day"), "protein_name")
        .agg(*classification.confusion_counts(label, 1 - label, prediction))
        .withColumn("f1", classification.f1_score())
        .withColumn("mcc", classification.matthews_correlation())
    )
    return build_aggregation_job(metrics_df, ["score_day", "protein_name"], job_dir)


def build_unknown_tokens_job(
    assays_df: DataFrame, vocabulary: Vocabulary, job_dir: str
) -> StreamJob:
    """Build a job tracking counts and first and last seen times of out-of-vocabulary tokens.

    Such tokens indicate that the vocabulary should be rebuilt.
    """
    known_tokens = complex_literal(list(vocabulary.head), "array<string>")
    n_occurrences = size("tokens") - size(array_remove("tokens", col("token")))
    token_stats_df = (
        assays_df.select(tokenize("molecule_smiles").alias("tokens"), "time_ingested")
        .withColumn("token", explode(array_except("tokens", known_tokens)))
        .groupBy("token")
        .agg(
            F.sum(n_occurrences).alias("n_uses"),
            count("*").alias("n_rows"),
            F.min("time_ingested").alias("first_seen"),
            F.max("time_ingested").alias("last_seen"),
        )
    )

    def drop_known_tokens(df: DataFrame) -> DataFrame:
        """Anti-join a large vocabulary after aggregation, which avoids skew from hot tokens."""
        return (
            df if vocabulary.is_inline else df.join(vocabulary.lines, "token", "anti")
        )

    return build_aggregation_job(token_stats_df, ["token"], job_dir, drop_known_tokens)
