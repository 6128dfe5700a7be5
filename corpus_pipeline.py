"""Pipeline from raw documents to token ids: clean, deduplicate, redact, mix and encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve their input columns, including extra ones, and keep ``n_chars`` in
sync with the text. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from bindloom.llm.bpe import BytePairEncoding
from bindloom.llm.line_rules import clean_documents
from bindloom.llm.minhash import drop_near_duplicates
from bindloom.llm.mixing import mix_sources
from bindloom.llm.secret_scan import redact_secrets
from bindloom.operators.parallel import ensure_scan_parallelism
from bindloom.sources.datasets import table_path
from bindloom.sources.scratch import materialize_with_cleanup


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    length = F.length("text").cast("bigint")
    return docs.withColumn("n_chars", length) if "n_chars" in docs.columns else docs


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines and filter out low-quality documents.

    Documents are dropped if they are null, short, repetitive or lose too much text in cleaning.
    """
    return _recompute_n_chars(clean_documents(ensure_scan_parallelism(docs)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per cluster of documents sharing 80% of word 5-grams.

    Documents with no words are not clustered and are always kept.
    """
    return drop_near_duplicates(ensure_scan_parallelism(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask keys, tokens and passwords. No rows are dropped, and null text stays null."""
    return _recompute_n_chars(redact_secrets(ensure_scan_parallelism(docs)))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, dropping documents with no words.

    Rows within each file are in mixture order, which the encoding stage preserves.
    """
    return mix_sources(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``source``, ``token_ids`` and ``n_tokens``.

    Null text produces no tokens.
    """
    encoded_df = BytePairEncoding.from_ranks().encode(docs)
    n_tokens = size("token_ids").cast("bigint").alias("n_tokens")
    return encoded_df.select("doc_id", "source", "token_ids", n_tokens)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("minhash_near_dedup", remove_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mixing", balance_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet in scratch space and deleted as soon as the next
    stage has written its own.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return spark.read.parquet(table_path(sf_dir, "documents"))
        _, stage = STAGES[n_stages - 1]
        return materialize_with_cleanup(
            spark, lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
