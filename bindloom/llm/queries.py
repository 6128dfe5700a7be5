"""Report queries that run each operator on a data directory with its production settings.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality) and ``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    floor,
    get,
    lit,
    posexplode,
    sha2,
    size,
    transform,
    when,
)

from bindloom.functions.scalars import complex_literal
from bindloom.llm.bpe import BytePairEncoding
from bindloom.llm.language import fit_language_model
from bindloom.llm.licenses import scan_licenses
from bindloom.llm.line_rules import evaluate_documents
from bindloom.llm.minhash import MinHash, cluster_near_duplicates
from bindloom.llm.mixing import build_mixing_schedule
from bindloom.llm.packing import chunk_documents, assign_pieces_to_sequences
from bindloom.llm.periodic_runs import find_periodic_runs
from bindloom.llm.quality_model import fit_quality_model, with_text_statistics
from bindloom.llm.range_join import cluster_near_duplicate_vectors
from bindloom.llm.secret_scan import SECRET_FORMAT_KINDS, scan_secrets
from bindloom.llm.whitening import Whitening, fit_whitening, has_finite_embedding
from bindloom.llm.word_tokens import WordTokenizer
from bindloom.models.arrays import to_matrix
from bindloom.operators.parallel import ensure_scan_parallelism
from bindloom.operators.tasks import make_batch_udf
from bindloom.sources.datasets import table_path
from bindloom.sources.scratch import materialize

_MIN_QUALITY = 0.3
_QUANTIZATION_SCALE = 256


def _read(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table)).select(*columns)


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return ensure_scan_parallelism(
        _read(spark, data_dir, "documents", "doc_id", "text", *extra_columns)
    )


def _is_in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def token_round_trip(
    spark: SparkSession, data_dir: str, ranks: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    encoded = BytePairEncoding.from_ranks(ranks).round_trip(
        _read_documents(spark, data_dir)
    )
    ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at an 80% word-bigram similarity threshold."""
    return cluster_near_duplicates(
        _read_documents(spark, data_dir), MinHash(shingle_words=2)
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses. The three base phrases are included even if suppressed."""
    phrases = F.filter("license_matches", lambda match: match["evidence"] == "phrase")

    def format_labels(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(phrases).cast("bigint").alias("n_base"),
        array_min(phrases["first_word"]).alias("first_word"),
        array_max(phrases["first_word"]).alias("last_word"),
        format_labels(phrases["label"]).alias("base_labels"),
        format_labels(concat(phrases["label"], "licenses")).alias("labels"),
        col("license_score").alias("score"),
    )


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count and cluster at a cosine similarity of at least 0.95."""
    return cluster_near_duplicate_vectors(
        _read(spark, data_dir, "embeddings", "vec_id", "embedding")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    docs = _read_documents(spark, data_dir, "lang").withColumn(
        "held_out", _is_in_fold(2, 4)
    )
    model = fit_language_model(docs.where(~col("held_out")))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as 'kind:start:end', with counts and digests of known formats.

    An assignment's span starts at the variable name, except in ``base_values_sha256``, where it
    starts at the value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column, start_field: str = "start") -> Column:
        texts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s[start_field], s["end"])
        )
        return array_join(texts, ",")

    base_spans = filter_by_kind(*SECRET_FORMAT_KINDS)
    return scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in SECRET_FORMAT_KINDS
        ],
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        sha2(format_spans(base_spans, "value_start"), 256).alias("base_values_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality probability, training without the 20% ``held_out`` split."""
    doc_stats = materialize(
        with_text_statistics(_read_documents(spark, data_dir)).drop("text")
    )
    labels = _read(spark, data_dir, "labels", "doc_id", "quality").where(
        ~_is_in_fold(0, 5)
    )
    model = fit_quality_model(doc_stats.join(labels.distinct(), "doc_id"))
    return model.score(doc_stats).select(
        "doc_id",
        _is_in_fold(0, 5).alias("held_out"),
        "score",
        (col("score") >= _MIN_QUALITY).cast("int").alias("predicted"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document occurrence in a data mixture that rebalances the sources."""
    return build_mixing_schedule(
        _read(spark, data_dir, "documents", "doc_id", "text", "source")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts, lines repeated within its source, and keep/drop decision."""
    return evaluate_documents(_read_documents(spark, data_dir, "source"))


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's most repeated run, with digests of all runs and the collapsed text."""

    def max_by_repeats(best: Column, run: Column) -> Column:
        keep_best = best["length"] * run["period"] >= run["length"] * best["period"]
        return when(keep_best, best).otherwise(run)

    def format_run(run: Column) -> Column:
        return concat(
            concat_ws(",", run["start"], run["length"], run["period"]), lit("\n")
        )

    runs_df = find_periodic_runs(docs.select("doc_id", "text"))
    return runs_df.withColumn(
        "top", aggregate("runs", get("runs", 0), max_by_repeats)
    ).select(
        "doc_id",
        size("runs").cast("bigint").alias("n_runs"),
        "top.*",
        expr("1000 * top.length DIV top.period").alias("exponent_milli"),
        sha2(array_join(transform("runs", format_run), ""), 256).alias("runs_sha256"),
        sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )


def _scaled_squared_distances(fit: Whitening, vectors: pa.ListArray) -> pa.Array:
    """Return squared distances from the mean times ``n_vectors`` squared, or null on overflow.

    Wraparound arithmetic is exact if the result fits in int64, which a float estimate checks.
    """
    matrix = to_matrix(vectors)
    wrapped_total = [int(value) % 2**64 for value in fit.total]
    diffs = fit.n_vectors * matrix - np.array(wrapped_total, np.uint64).view(np.int64)
    estimates = np.square(float(fit.n_vectors) * matrix - fit.total).sum(axis=1)
    return pa.array(np.square(diffs).sum(axis=1), mask=estimates > 2.0**63 * (1 - 1e-9))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding in steps of 1/256 and return its top four whitened components.

    ``deviation`` is the exact squared distance from the mean, multiplied by the square of ``n``,
    the number of distinct vectors. It is null if the value overflows 64 bits.
    """
    df = _read(spark, data_dir, "embeddings", "vec_id", "embedding").where(
        has_finite_embedding()
    )
    quantized = transform(
        "embedding", lambda x: floor(_QUANTIZATION_SCALE * x.cast("double"))
    )
    fit = fit_whitening(df.withColumn("embedding", quantized))

    quantized_df = df.where(size("embedding") == len(fit.total)).withColumn(
        "embedding", quantized
    )
    deviation = make_batch_udf(
        spark, partial(_scaled_squared_distances, fit), "bigint"
    )("embedding")
    return (
        fit.apply(quantized_df.withColumn("deviation", deviation))
        .select(
            "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
        )
        .select(
            "vec_id",
            (col("place") + 1).alias("component"),
            lit(fit.n_vectors).cast("bigint").alias("n"),
            "deviation",
            "whitened",
            get(
                complex_literal(fit.explained.tolist(), "array<double>"), "place"
            ).alias("explained"),
            lit(fit.identity_error).alias("identity_error"),
        )
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed sequences and its token id checksum."""
    chunks = chunk_documents(
        _read_documents(spark, data_dir), WordTokenizer.from_file(tokenizer)
    )
    return assign_pieces_to_sequences(
        chunks.withColumn("ids_crc32", crc32("tokens")).drop("tokens")
    )
