"""Detect and collapse periodic runs in text, such as the output of a model stuck in a loop.

Every maximal periodic run has a root, one period long, that is the longest Lyndon word starting at
its position under one of two opposite word orderings (Bannai et al., "The 'Runs' Theorem", 2017).
This gives at most two candidates per word, regardless of the period. Longest common extension
queries on the suffix trees of the document and its reverse extend each candidate both ways.

A run repeats each of its word bigrams. Spans without repeated bigrams cannot be part of a run, so
each is replaced with a unique sentinel before the trees are built. This does not affect the result.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from bindloom.llm.batches import make_sliced_udf, text_or_empty
from bindloom.llm.columns import with_struct_fields
from bindloom.llm.suffix_tree import SuffixTree
from bindloom.llm.words import Words, lengths_to_offsets

_RUN_FIELDS = ["start", "length", "period"]
_RESULT_SCHEMA = (
    "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, "
    "collapsed_text string"
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _longest_lyndon_words(ranks: np.ndarray) -> np.ndarray:
    """Return (start, end) rows. Each Lyndon word ends where the next smaller suffix begins."""
    spans, stack, ranks = [], [], ranks.tolist()
    for position, rank in enumerate(ranks):
        while stack and ranks[stack[-1]] > rank:
            spans += stack.pop(), position
        stack.append(position)
    return np.array(spans, np.int64).reshape(-1, 2)


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    n_starts, n_ends = (
        np.bincount(positions, minlength=size + 1) for positions in (starts, ends)
    )
    return np.cumsum(n_starts - n_ends)[:-1] > 0


@dataclass(frozen=True)
class RunRule:
    """Detects runs that span at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("a run holds its period at least twice")

    def runs(self, symbols: np.ndarray) -> np.ndarray:
        """Return (start, length, smallest period) rows, sorted by start and then by period."""
        forward = SuffixTree(symbols)
        backward = SuffixTree(symbols[::-1])
        orders = forward.ranks, -forward.ranks
        roots, ends = np.concatenate(
            [_longest_lyndon_words(ranks) for ranks in orders]
        ).T
        left_lce = backward.extensions(len(symbols) - roots, len(symbols) - ends)
        periods = ends - roots
        lengths = left_lce + periods + forward.extensions(roots, ends)
        is_run = lengths >= np.maximum(self.min_words, self.min_repeats * periods)
        # A run has a root in each of its periods, and the first two are enough to find it.
        runs = np.column_stack([roots - left_lce, periods, lengths])[
            is_run & (left_lce <= periods)
        ]
        return np.unique(runs, axis=0)[:, [0, 2, 1]]

    def _repetitive_stretches(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of candidate spans. Every run lies within one of them."""
        rows = np.repeat(
            np.arange(len(words.bounds) - 1, dtype=np.uint64), np.diff(words.bounds)
        )
        ids = words.ids.astype(np.uint64)
        # Hash collisions overcount bigrams, which is safe: it only retains extra words.
        hashes = (
            (rows[1:] << 32 | ids[:-1]) * _HASH_MULTIPLIER + ids[1:]
        ) * _HASH_MULTIPLIER
        buckets = (hashes >> (63 - len(ids).bit_length())).astype(np.intp)
        is_repeated = (np.bincount(buckets)[buckets] >= self.min_repeats - 1) & (
            rows[1:] == rows[:-1]
        )
        boundaries = np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
        starts, inclusive_ends = boundaries.reshape(-1, 2).T
        is_long = inclusive_ends + 1 - starts >= self.min_words
        return starts[is_long], inclusive_ends[is_long] + 1

    def _all_runs(self, words: Words) -> np.ndarray:
        """Return the ``runs`` of all texts, with starts as word offsets into the whole batch."""
        starts, ends = self._repetitive_stretches(words)
        positions = np.flatnonzero(_coverage_mask(starts, ends, len(words.ids)))
        gaps = np.searchsorted(positions, starts)
        symbols = np.insert(
            words.ids[positions], gaps, len(words.distinct) + np.arange(len(gaps))
        )
        positions = np.insert(positions, gaps, starts)

        runs = [np.empty((0, 3), np.int64)]
        offsets = np.unique(np.searchsorted(positions, words.bounds))
        for start, end in zip(offsets, offsets[1:]):
            runs.append(self.runs(symbols[start:end]))
            runs[-1][:, 0] = positions[start + runs[-1][:, 0]]
        return np.concatenate(runs)

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        words = Words.of(texts)
        starts, lengths, periods = self._all_runs(words).T
        run_offsets = np.searchsorted(starts, words.bounds)
        relative_starts = starts - np.repeat(words.bounds[:-1], np.diff(run_offsets))
        runs = pa.StructArray.from_arrays(
            [relative_starts, lengths, periods], _RUN_FIELDS
        )
        keep_mask = ~_coverage_mask(starts + periods, starts + lengths, len(words.ids))
        kept_words = words.distinct.cast(pa.string()).take(words.ids[keep_mask])
        fields = {
            "n_words": np.diff(words.bounds).astype(np.int64),
            "runs": pa.ListArray.from_arrays(run_offsets, runs),
            "collapsed_text": pc.binary_join(
                pa.ListArray.from_arrays(
                    lengths_to_offsets(keep_mask)[words.bounds], kept_words
                ),
                " ",
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def find_periodic_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed_text`` columns in one pass, without a shuffle.

    Words are split on ASCII whitespace and compared exactly. ``runs`` lists the ``start`` word,
    ``length`` and smallest ``period`` of every maximal run in the text, sorted by start and then by
    period; runs may overlap and nest. ``collapsed_text`` drops every word after the first period of
    each run and joins the remaining words with single spaces.

    Rows are processed independently, including duplicates. Null or empty text has no runs and
    collapses to the empty string. Existing columns with these names are overwritten, and empty
    input returns an empty result.
    """
    find_runs_udf = make_sliced_udf(docs.sparkSession, lambda: rule, _RESULT_SCHEMA)
    return with_struct_fields(docs, find_runs_udf(text_or_empty()))
