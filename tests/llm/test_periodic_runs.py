"""Tests for suffix trees and periodic run detection against brute-force references."""

import hashlib
import random
from fractions import Fraction
from itertools import groupby, permutations
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bindloom.llm.periodic_runs import RunRule, find_periodic_runs
from bindloom.llm.queries import periodic_run_report
from bindloom.llm.suffix_tree import SuffixTree
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    make_documents_df,
    with_colliding_columns,
)
from tests.support import assert_rows, executed_plan


def reference_periodic_runs(words, rule=RunRule()):
    """Find periodic runs by brute force, keeping the smallest period for each span."""
    periods = {}
    for period in range(1, len(words) // rule.min_repeats + 1):
        start = 0
        for is_match, group in groupby(a == b for a, b in zip(words, words[period:])):
            length = len(list(group)) + period
            if is_match and length >= max(rule.min_words, rule.min_repeats * period):
                periods.setdefault((start, length), period)
            start += length - period
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def reference_report(words):
    runs = reference_periodic_runs(words)
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    collapsed_text = b" ".join(
        word for i, word in enumerate(words) if i not in dropped_positions
    )
    serialized_runs = b"".join(b"%d,%d,%d\n" % run for run in runs)
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    top_run_fields = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4
    )
    return (
        len(runs),
        *top_run_fields,
        *(
            hashlib.sha256(data).hexdigest()
            for data in (serialized_runs, collapsed_text)
        ),
    )


def make_nested_repeats(rng, depth):
    if not depth:
        return [rng.choice(["a", "A", "é\xa0"])]
    parts = [
        make_nested_repeats(rng, depth - 1) * rng.choice([1, 1, 3, 4, 6])
        for _ in range(3)
    ]
    return sum(parts[: rng.randint(1, 3)], [])[:200]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=40))
def test_suffix_tree_ranks_and_common_prefixes_match_brute_force(symbols):
    tree = SuffixTree(np.array(symbols))
    positions = range(len(symbols) + 1)
    assert list(np.argsort(tree.ranks)) == sorted(positions, key=lambda i: symbols[i:])
    pairs = list(permutations(positions, 2))
    expected = [len(commonprefix([symbols[i:], symbols[j:]])) for i, j in pairs]
    assert list(tree.extensions(*np.array(pairs).T)) == expected


@pytest.mark.parametrize("rule", [RunRule(), RunRule(2, 2), RunRule(9, 3)])
def test_finds_all_runs_in_full_and_reduced_texts(rule):
    rng, fibonacci = random.Random(0), ["a", "ab"]
    while len(fibonacci[-1]) < 300:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [make_nested_repeats(rng, i % 4) for i in range(300)]
    texts += [
        *(rng.choices("ab", k=length) for length in range(60)),
        *map(list, fibonacci),
    ]
    for words, result in zip(
        texts, rule(pa.array(map(" ".join, texts))).to_pylist(), strict=True
    ):
        expected = reference_periodic_runs(words, rule)
        assert [tuple(run.values()) for run in result["runs"]] == expected
        assert (
            list(map(tuple, rule.runs(np.unique(words, return_inverse=True)[1])))
            == expected
        )


def test_report_matches_reference(spark):
    rng = random.Random(1)
    texts = [
        rng.choice(" \t\n\v\f\r").join(["", *make_nested_repeats(rng, 3), ""])
        for _ in range(80)
    ]
    texts += [
        *EDGE_CASE_TEXTS[:-1],
        "a b " * 6 + "x " + "c " * 6,
        "a " * 5,
        "a b c " * 3 + "a b",
    ]
    expected = [
        (n, *reference_report((text or "").encode().split()))
        for n, text in enumerate(texts)
    ]
    report_df = periodic_run_report(documents(spark, texts))
    assert_rows(report_df, expected)
    assert [dtype for _, dtype in report_df.dtypes] == ["bigint"] * 6 + ["string"] * 2
    assert "Exchange" not in executed_plan(report_df)


def test_handles_very_long_texts_and_periods(spark):
    period = " ".join(f"w{i}" for i in range(10_000))
    texts = [EDGE_CASE_TEXTS[-1], f"first {f'{period} ' * 4}w0 last", "la " * 50_000]
    rows = collect_sorted_by_id(find_periodic_runs(documents(spark, texts)))
    assert [row.runs for row in rows] == [[], [(1, 40_001, 10_000)], [(0, 50_000, 1)]]
    assert [row.collapsed_text for row in rows] == [
        texts[0],
        f"first {period} last",
        "la",
    ]


def test_handles_edge_cases_column_collisions_and_empty_input(spark):
    rows = [(1, "x " * 3, None), (1, "x " * 3, None), (None, None, None)]
    docs_df = with_colliding_columns(make_documents_df(spark, rows))
    runs_df = find_periodic_runs(docs_df).select(
        "n_words", "runs", "collapsed_text", "_working"
    )
    assert_rows(runs_df, [(3, [], "x x x", "mine")] * 2 + [(0, [], "", "mine")])
    assert periodic_run_report(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least twice"):
        RunRule(min_repeats=1)
