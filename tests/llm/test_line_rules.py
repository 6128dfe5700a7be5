"""Tests for the quality rules: text metrics, boilerplate line removal and document filtering."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from bindloom.llm.line_rules import LineRules, clean_documents, evaluate_documents
from bindloom.llm.queries import quality_verdicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    write_data_folder,
    documents,
    make_random_text,
    make_documents_df,
)
from tests.support import assert_rows, sample_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_line_counts(text):
    words = WORD.findall(text)
    line_counts = Counter(line for line in text.split("\n") if WORD.search(line))
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(count - 1 for count in line_counts.values()),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_counts_match_reference(spark, tmp_path):
    sample = pq.read_table(f"{sample_dir('sf0.01')}/documents.parquet")[
        "text"
    ].to_pylist()
    half_repeated = (
        f"{make_random_text(1, 15)} {make_random_text(2, 30)} {make_random_text(1, 15)}"
    )
    boundary_texts = [make_random_text(0, 49), make_random_text(0, 50), half_repeated]
    texts = [*EDGE_CASE_TEXTS, "a a a a", "a\r\na\n \n \na\n#<é>", *boundary_texts]
    folder = write_data_folder(tmp_path, documents=documents(spark, texts + sample))
    for row, text in zip(
        collect_sorted_by_id(quality_verdicts(spark, folder)),
        texts + sample,
        strict=True,
    ):
        assert row[1:7] == reference_line_counts(text or "")
        assert row.kept == (not row.base_failed and not row.depleted)


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_removes_boilerplate_lines_per_host(spark, set_conf, broadcast_limit):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    footer = make_random_text(999, 60)
    rows = []
    expected = []
    for doc_id, host in enumerate(["busy"] * 6 + [None] * 6 + ["quiet"] * 5):
        menu = f"Home | Page {doc_id % 10}" if doc_id % 2 else "  HOME page 7!"
        text = f"{menu}\n---\n{make_random_text(doc_id)}\n\n{footer}"
        rows.append((doc_id, text, host))
        expected.append(
            (
                doc_id,
                text if host == "quiet" else f"---\n{make_random_text(doc_id)}\n",
                host,
            )
        )
    duplicates = [
        (doc_id, make_random_text(500), "busy") for doc_id in [*range(100, 120), None]
    ]
    depleted = [(200, f"{footer}\n{make_random_text(200, 19)}", "busy")]
    docs_df = make_documents_df(
        spark, [*rows, rows[0], *duplicates, *depleted, (201, None, "busy")]
    )

    cleaned_df = clean_documents(docs_df).select("doc_id", "text", "source")
    assert_rows(cleaned_df, [*expected, expected[0], *duplicates])
    results_df = evaluate_documents(docs_df).where("doc_id IN (0, 200)")
    assert_rows(
        results_df.select("kept", "depleted", "n_words_left", "removed_lines"),
        [(True, False, 81, [0, 4])] * 2 + [(False, True, 19, [0])],
    )


@pytest.mark.parametrize(("highest_limit", "n_changed"), [(1000, 11), (9, 21)])
def test_frequency_threshold_scales_with_host_size_up_to_cap(
    spark, highest_limit, n_changed
):
    headers = ["eleven times"] * 11 + ["ten times"] * 10 + [""] * 79
    docs_df = documents(
        spark,
        [f"{header}\n{make_random_text(seed)}" for seed, header in enumerate(headers)],
    )
    results_df = evaluate_documents(
        docs_df, LineRules(host_share=0.1, highest_limit=highest_limit)
    )
    assert results_df.where("size(removed_lines) > 0").count() == n_changed


def test_line_removal_matches_per_host_reference(spark):
    def normalize_lines(text):
        normalized = re.sub(
            r"[!-/:-@\[-`{-~]", "", re.sub("[0-9]", "0", text.casefold())
        )
        return [" ".join(WORD.findall(line)) for line in normalized.split("\n")]

    docs = (
        pq.read_table(f"{sample_dir('sf0.01')}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
    distinct_docs = {(doc["source"], doc["text"]) for doc in docs}
    host_sizes = Counter(host for host, _ in distinct_docs)
    line_counts = Counter(
        (host, line)
        for host, text in distinct_docs
        for line in set(normalize_lines(text))
    )
    results = collect_sorted_by_id(quality_verdicts(spark, sample_dir("sf0.01")))
    for doc, result in zip(docs, results, strict=True):
        host, lines = doc["source"], normalize_lines(doc["text"])
        threshold = min(max(host_sizes[host] / 100, 5), 1000)
        removed = [
            i
            for i, line in enumerate(lines)
            if line and line_counts[host, line] > threshold
        ]
        n_words = [len(WORD.findall(line)) for line in doc["text"].split("\n")]
        n_remaining = sum(n_words) - sum(n_words[i] for i in removed)
        depleted = bool(removed) and n_remaining < max(20, sum(n_words) / 4)
        assert (result.removed_lines, result.n_words_left) == (removed, n_remaining)
        assert result.kept == (not result.base_failed and not depleted)
    assert sum(bool(result.removed_lines) for result in results) > 50
