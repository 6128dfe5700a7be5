"""Small synthetic corpora and a reference connected components implementation for tests."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from bindloom.sources.datasets import create_literal_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "word",
    "12345 678",
    "a\x00b\x1cc\x85d\xa0e f  　",
    "İstanbul ǅ ß K 漢字かな 👩‍🔬 é",
    "It's <|endoftext|> here,  isn't it?\n\n  Yes  ",
    "x" * 20_000,
    " ".join(f"w{i}" for i in range(200_000)),
]

# Names that the operators use for their output and temporary columns.
COLLIDING_COLUMNS = """
    _working _working_ _salt _route _key0 _slice a block buckets cell change component_id content
    count epoch fingerprint hash host identity kept label lang_pred leader licenses lines load
    n_tokens n_words node part position rank score secrets share side statistics token_ids weight
""".split() + ["dotted.name"]


def make_random_text(seed: int, n_words: int = 80) -> str:
    """Generate random words that are unlikely to overlap with those from other seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("ghijklmnopqrstuvwxyz", k=5)) for _ in range(n_words)
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text, source) tuples."""
    full_rows = [
        (n, text, "en", source, text and len(text) or 0) for n, text, source in rows
    ]
    return create_literal_df(spark, full_rows, DOCUMENT_SCHEMA)


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a single-source documents DataFrame with sequential IDs starting at 0."""
    return make_documents_df(
        spark, [(doc_id, text, "web") for doc_id, text in enumerate(texts)]
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in COLLIDING_COLUMNS if name not in df.columns}
    )


def write_data_folder(folder: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect the rows and sort them by the first column."""
    return sorted(df.collect(), key=lambda row: row[0])


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
