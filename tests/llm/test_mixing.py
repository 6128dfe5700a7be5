"""Tests for temperature-based source mixing: exponent search, weights and sampling schedule."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, struct

from bindloom.functions.scalars import row_hash
from bindloom.llm.mixing import (
    MixingConfig,
    mix_sources,
    build_mixing_schedule,
    compute_source_weights,
)
from bindloom.llm.queries import source_mixture
from bindloom.sources.datasets import create_literal_df
from tests.llm.corpus import write_data_folder, make_documents_df
from tests.support import assert_rows, executed_plan, collect_sorted_rows

TOKENS_BY_SOURCE = {"big": 90_000, "mid": 9000, None: 1000}


def collect_source_weights(spark, config, tokens=TOKENS_BY_SOURCE):
    counts_df = create_literal_df(
        spark, [*tokens.items(), ("idle", 0)], "source string, n_tokens long"
    )
    return compute_source_weights(counts_df, config).toPandas()


def entropy(weights):
    return -(weights * np.log(weights)).sum() / np.log(len(weights))


def test_exponent_reaches_target_entropy(spark):
    weights_pdf = collect_source_weights(
        spark, MixingConfig(target_entropy=0.8, max_epochs=100)
    )
    powers = (
        weights_pdf.source_tokens / sum(TOKENS_BY_SOURCE.values())
    ) ** weights_pdf.exponent
    assert np.allclose(weights_pdf.weight, powers / powers.sum())
    assert 0.8 <= entropy(weights_pdf.weight) < 0.80001


def test_max_epochs_caps_upsampling(spark):
    weights_pdf = collect_source_weights(
        spark, MixingConfig(target_entropy=0.8, max_epochs=3, budget_share=2)
    )
    assert (
        max(weights_pdf.quota / weights_pdf.source_tokens) == 3
        and entropy(weights_pdf.weight) < 0.8
    )
    assert weights_pdf.quota.sum() == pytest.approx(200_000, abs=2)


@pytest.mark.parametrize("tokens", [{"only": 7}, {"a": 100, "b": 101}])
def test_balanced_sources_are_not_reweighted(spark, tokens):
    weights_pdf = collect_source_weights(spark, MixingConfig(), tokens)
    assert set(weights_pdf.exponent) == {1} and list(weights_pdf.quota) == list(
        weights_pdf.source_tokens
    )


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError, match="budget_share"):
        MixingConfig(max_epochs=2, budget_share=3)


def test_samples_each_source_in_shuffled_epochs_up_to_quota(spark, set_conf):
    sources = ["big"] * 900 + ["mid"] * 80 + [None] * 20
    docs_df = make_documents_df(
        spark, [(n, "w " * (1 + n % 19), source) for n, source in enumerate(sources)]
    )
    config = MixingConfig(block_tokens=60, max_epochs=3.5)
    schedule_df = build_mixing_schedule(docs_df, config)
    rows = schedule_df.collect()
    budget = sum(1 + n % 19 for n in range(1000))
    for source, n_docs in Counter(sources).items():
        source_rows = sorted(
            (row for row in rows if row.source == source), key=lambda row: row.position
        )
        quota, end_offsets = round(source_rows[0].weight * budget), np.cumsum(
            [row.n_tokens for row in source_rows]
        )
        assert abs(end_offsets[-1] - quota) <= 19 / 2
        assert np.allclose(
            [row.position * quota for row in source_rows], [0, *end_offsets[:-1]]
        )
        assert [row.epoch for row in source_rows] == [
            i // n_docs for i in range(len(source_rows))
        ]
        assert len({(row.doc_id, row.epoch) for row in source_rows}) == len(source_rows)
    assert [row.doc_id for row in source_rows[:20]] != [
        row.doc_id for row in source_rows[20:40]
    ]
    assert "Python" not in executed_plan(schedule_df)

    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_rows(build_mixing_schedule(docs_df.repartition(13), config), rows)


def test_report_matches_reference_schedule(spark, tmp_path):
    sources = ["big"] * 400 + ["mid"] * 120 + ["small"] * 40
    lengths = [100 + 37 * n % 700 for n in range(len(sources))]
    docs_df = make_documents_df(
        spark, [(n, "w " * lengths[n], source) for n, source in enumerate(sources)]
    )
    tokens = Counter()
    for source, length in zip(sources, lengths):
        tokens[source] += length
    low = 0
    high = 1
    sizes = np.array(list(tokens.values()))
    for _ in range(20):
        mid = (low + high) / 2
        meets_target = entropy(sizes**mid / sum(sizes**mid)) >= 0.98
        low, high = (mid, high) if meets_target else (low, mid)

    doc_hashes = dict(docs_df.select("doc_id", row_hash(42, "doc_id")).collect())
    block_epochs = [
        ((s, block), epoch) for s in tokens for block in range(3) for epoch in range(4)
    ]
    block_epochs = create_literal_df(
        spark, block_epochs, "block struct<source: string, number: bigint>, epoch int"
    )
    block_hashes = dict(
        block_epochs.select(
            struct("block.*", "epoch"), row_hash(42, *block_epochs.columns)
        ).collect()
    )
    expected = []
    for source, weight in zip(tokens, sizes**low / sum(sizes**low)):
        quota, offset, n_blocks = (
            round(weight * sum(lengths)),
            0,
            -(-tokens[source] // 2**16),
        )
        doc_epochs = [
            (n, epoch) for n in doc_hashes if sources[n] == source for epoch in range(4)
        ]
        doc_epochs.sort(
            key=lambda r: (
                r[1],
                block_hashes[source, doc_hashes[r[0]] % n_blocks, r[1]],
                doc_hashes[r[0]],
            )
        )
        for n, epoch in doc_epochs:
            if offset + lengths[n] / 2 <= quota:
                expected.append((n, source, lengths[n], weight, epoch, offset / quota))
            offset += lengths[n]
    assert 0 < low < 1 and {row[4] for row in expected} == {0, 1, 2, 3}
    assert_rows(
        source_mixture(spark, write_data_folder(tmp_path, documents=docs_df)), expected
    )


def test_upsampled_rows_preserve_columns(spark):
    nonempty_rows = [(1, "a b", "x"), (1, "a b", "x"), (None, "a b c d", None)]
    docs_df = make_documents_df(spark, [*nonempty_rows, (2, None, "x"), (3, " ", "y")])
    mixed_df = mix_sources(docs_df, MixingConfig(budget_share=2))
    assert_rows(
        mixed_df, collect_sorted_rows(make_documents_df(spark, nonempty_rows)) * 2
    )


def test_accepts_custom_token_count_column(spark):
    docs_df = make_documents_df(spark, [(1, "abc", "x")])
    assert build_mixing_schedule(docs_df, n_tokens=col("n_chars")).first().n_tokens == 3
