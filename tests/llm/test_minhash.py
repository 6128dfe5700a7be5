"""Tests for MinHash near-duplicate clustering against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from bindloom.llm.minhash import (
    MinHash,
    drop_near_duplicates,
    find_linkable_documents,
    cluster_near_duplicates,
)
from bindloom.llm.queries import duplicate_documents
from bindloom.llm.tiles import deal_to_tiles
from bindloom.sources.datasets import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    make_documents_df,
    reference_connected_components,
)
from tests.support import assert_rows, sample_dir


def brute_force_clusters(texts, width):
    shingles = {}
    for doc_id, text in texts.items():
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingles[doc_id] = {" ".join(words[start : start + width]) for start in starts}
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(shingles.items(), 2)
        if a and 0.8 <= len(b) / len(a) <= 1.25 and 100 * len(a & b) >= 80 * len(a | b)
    ]
    components = reference_connected_components(shingles, edges)
    return [(n, len(shingles[n]), components[n], components[n] == n) for n in shingles]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def test_sample_clusters_match_brute_force(spark):
    folder = sample_dir("sf0.01")
    table = pq.read_table(f"{folder}/documents.parquet").to_pydict()
    expected = brute_force_clusters(dict(zip(table["doc_id"], table["text"])), 2)
    assert_rows(duplicate_documents(spark, folder), expected)


@pytest.mark.parametrize("width", [2, 5])
def test_handles_edge_cases_transitive_matches_and_exact_threshold(spark, width):
    words = make_random_text(1, 400).split()
    chain = [" ".join(words[start : start + 100]) for start in range(200, 0, -8)]
    sizes = [(2, 100), (2, 80), (3, 100), (3, 79)]
    boundary_texts = [
        make_random_text(seed, n_shingles + width - 1) for seed, n_shingles in sizes
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "WORD\n",
        "É",
        "é",
        "a b",
        "b a",
        *chain,
        *boundary_texts,
    ]
    clusters_df = cluster_near_duplicates(documents(spark, texts), MinHash(width))
    assert_rows(clusters_df, brute_force_clusters(dict(enumerate(texts)), width))


def test_skewed_buckets_preserve_all_matches(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(0)
    original = make_random_text(0, 100)
    outliers = [
        apply_random_edits(original, rng.randrange(5, 12), rng) for _ in range(60)
    ]
    outlier_variants = [apply_random_edits(text, 5, rng) for text in outliers]
    texts = [
        *outliers,
        *outlier_variants,
        *[apply_random_edits(original, 1, rng) for _ in range(120)],
        *[original] * 150,
    ]
    rng.shuffle(texts)
    # A few narrow LSH bands hash most documents to the same buckets, far exceeding block_rows.
    minhash = MinHash(shingle_words=2, bands=8, band_width=1, block_rows=16)
    clusters_df = cluster_near_duplicates(documents(spark, texts), minhash)
    assert_rows(clusters_df, brute_force_clusters(dict(enumerate(texts)), 2))


@pytest.fixture
def n_rows_in_tiles(monkeypatch):
    counts = []

    def deal_to_tiles_spy(*args):
        tiles_df = deal_to_tiles(*args)
        counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr("bindloom.llm.minhash.deal_to_tiles", deal_to_tiles_spy)
    return counts


def test_duplicates_matching_only_the_original_skip_tiling(spark, n_rows_in_tiles):
    rng = random.Random(0)
    original = make_random_text(0, 200)
    texts = [*[apply_random_edits(original, 8, rng) for _ in range(1500)], original]
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), MinHash(shingle_words=2)
    )
    assert {row.component_id for row in clusters_df.collect()} == {
        0
    } and n_rows_in_tiles == [0]


def test_prunes_templated_pages_and_finds_their_duplicates(spark, n_rows_in_tiles):
    rng = random.Random(0)
    template = make_random_text(0, 80)
    pages = [
        f"{template} {make_random_text(seed, rng.randrange(14, 40))}"
        for seed in range(1, 600)
    ]
    texts = [*pages, *[f"{page} more" for page in pages[:10]], f"{template} alone"]
    minhash = MinHash(shingle_words=2, bands=8, band_width=1, block_rows=16)
    clusters_df = cluster_near_duplicates(documents(spark, texts), minhash)
    assert_rows(clusters_df, brute_force_clusters(dict(enumerate(texts)), 2))
    assert n_rows_in_tiles[0] < 3 * len(texts)


def test_overlap_bound_keeps_matches_at_exact_threshold(spark):
    def make_text(shared_seed, n_shared, unique_seed, n_unique):
        return f"{make_random_text(shared_seed, n_shared)} {make_random_text(unique_seed, n_unique)}"

    rows = [
        *[(n, n, make_text(100, 80, n, 10)) for n in (1, 2)],
        *[
            (n, n, make_text(101, 80, n, n_unique))
            for n, n_unique in [(3, 0), (4, 11), (5, 20), (6, 21)]
        ],
        *[(n, 7, make_text(102, 80, n, 1)) for n in (7, 8)],
        (5, 5, make_random_text(103)),
    ]
    texts_df = create_literal_df(
        spark, rows, "doc_id bigint, component_id bigint, text string"
    )
    expected = [(1, True), (2, True), (3, True), (4, False), (5, False)]
    assert_rows(find_linkable_documents(texts_df, MinHash(shingle_words=1)), expected)


def test_signature_and_band_collision_rates_match_theory():
    minhash = MinHash(shingle_words=1)
    signature_rates = []
    band_rates = []
    for seed in range(200):
        pair = make_random_text(seed, 100), make_random_text(seed, 80)
        signature_rates.append(
            np.mean(np.equal(*[list(minhash.signature(text)) for text in pair]))
        )
        band_rates.append(
            np.mean(np.equal(*[minhash.sketch(text)[2] for text in pair]))
        )
    assert (
        np.mean(signature_rates) == pytest.approx(0.8, abs=0.01)
        and np.std(signature_rates) < 0.03
    )
    assert np.mean(band_rates) == pytest.approx(0.8**6, abs=0.02)


def test_keeps_one_row_per_cluster(spark):
    text = make_random_text(0, 200)
    rows = [(5, text, "a")] * 2 + [
        (7, f"{text} more", "b"),
        (None, text, "c"),
        (9, None, "d"),
    ]
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, rows))
    assert_rows(
        deduplicated_df.select("doc_id", "source"), [(5, "a"), (None, "c"), (9, "d")]
    )
