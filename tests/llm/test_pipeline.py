"""End-to-end pipeline tests, plus edge-case and empty-input tests for stages and operators."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from bindloom.llm import queries
from bindloom.llm.bpe import BytePairEncoding
from bindloom.llm.language import LanguageTraining, fit_language_model
from bindloom.llm.licenses import scan_licenses
from bindloom.llm.minhash import drop_near_duplicates
from bindloom.llm.quality_model import fit_quality_model, with_text_statistics
from bindloom.llm.secret_scan import scan_secrets
from bindloom.sources.datasets import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    write_data_folder,
    documents,
    make_random_text,
    make_documents_df,
    with_colliding_columns,
)


@pytest.fixture
def odd_documents(spark):
    rows = [
        (n, text, None if n % 2 else "web") for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(50, make_random_text(1), "web")] * 2 + [
        (None, make_random_text(2), None),
        (None, None, None),
    ]
    return with_colliding_columns(make_documents_df(spark, rows))


def test_tokenized_output_reflects_all_stages(spark, tmp_path):
    bodies = [make_random_text(seed, 100) for seed in range(8)]
    # The token is a fake credential for testing.
    texts = [
        *bodies[:7],
        f"{bodies[7]} token=9c1f7e2ab84d0635",
        f"{bodies[0]} again",
        "too short",
    ]
    folder = write_data_folder(
        tmp_path, documents=documents(spark, [f"Menu\n{text}" for text in texts])
    )
    decoded_df = BytePairEncoding.from_ranks().decode(
        corpus_pipeline.run(spark, folder)
    )
    expected = [*bodies[:7], f"{bodies[7]} token=[SECRET]"]
    assert [row.decoded_text for row in collect_sorted_by_id(decoded_df)] == expected


def test_every_output_chunk_matches_mixture_weights(spark, tmp_path):
    rows = [
        (n, make_random_text(n, 10), "large" if n < 900 else "small")
        for n in range(1000)
    ]
    docs_df = make_documents_df(spark, rows)
    for name, stage in corpus_pipeline.STAGES[-2:]:
        stage(spark, docs_df, "").write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
    output_pdf = docs_df.toPandas()
    is_small = (output_pdf.source == "small").to_numpy()
    assert all(abs(chunk.mean() - 0.4) < 0.02 for chunk in np.array_split(is_small, 10))
    assert output_pdf.doc_id[is_small][:100].nunique() == 100


def test_drops_all_rows_for_doc_id_if_any_is_a_duplicate(spark):
    rows = [
        (1, make_random_text(1), "web"),
        (2, make_random_text(1), "web"),
        (2, make_random_text(2), "web"),
        (3, make_random_text(3), "web"),
    ]
    assert [
        row.doc_id
        for row in collect_sorted_by_id(
            drop_near_duplicates(make_documents_df(spark, rows))
        )
    ] == [1, 3]


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("quality_rules", 4),
        ("minhash_near_dedup", 13),
        ("secret_scan", 14),
        ("source_mixing", None),
        ("byte_bpe", 14),
    ],
)
def test_stages_handle_edge_cases_and_empty_input(spark, odd_documents, name, n_rows):
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, odd_documents, "")
    rows = result_df.collect()
    assert rows and n_rows in (None, len(rows))
    if name != "byte_bpe":
        assert result_df.dtypes == odd_documents.dtypes
        assert {value for row in rows for value in row[5:]} == {"mine"}
        assert all(row.n_chars == len(row.text) for row in rows if row.text)
    assert stage(spark, documents(spark, []), "").count() == 0


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    # Synthetic text that is intentionally invalid UTF-8.
    docs_df = documents(spark, ["", ""]).withColumn(
        "text", lit(b"caf\xe9 au lait").cast("string")
    )
    (row,) = (
        BytePairEncoding.from_ranks()
        .round_trip(drop_near_duplicates(docs_df))
        .collect()
    )
    assert row.decoded_bytes == "caf\ufffd au lait".encode()


def test_scorers_overwrite_colliding_columns_and_preserve_rows(odd_documents):
    docs_df = with_text_statistics(odd_documents).withColumn(
        "quality", col("doc_id") % 2
    )
    language_model = fit_language_model(odd_documents, LanguageTraining(epochs=1))
    for operator in (
        scan_licenses,
        scan_secrets,
        language_model.predict,
        fit_quality_model(docs_df).score,
    ):
        result_df = operator(docs_df)
        assert len(set(result_df.columns)) == len(result_df.columns)
        assert [row["_working"] for row in result_df.collect()] == ["mine"] * 14


@pytest.mark.parametrize(
    "report",
    [
        queries.token_round_trip,
        queries.duplicate_documents,
        queries.license_report,
        queries.predicted_languages,
        queries.secret_report,
        queries.quality_scores,
        queries.source_mixture,
        queries.quality_verdicts,
        queries.packed_pieces,
    ],
)
def test_reports_handle_empty_input(spark, tmp_path, report):
    labels_df = create_literal_df(spark, [], "doc_id bigint, quality int")
    folder = write_data_folder(
        tmp_path, documents=documents(spark, []), labels=labels_df
    )
    assert report(spark, folder).collect() == []
