"""Pack documents into as few training sequences as possible, splitting only those that are too long.

See Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Pieces are hash-partitioned
into pools of bounded size. Each pool has the same length distribution as the corpus and is
bin-packed in one task (see ``bins``), which concentrates its free space in a few sequences. These
stay open and are repacked as pools are merged hierarchically, until one pool remains. Packing uses
only lengths, so token data is never shuffled through the pools.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    md5,
    pmod,
    posexplode,
    raise_error,
    sort_array,
    struct,
    when,
)

from bindloom.llm.batches import make_sliced_udf, text_or_empty
from bindloom.llm.bins import Bin, best_fit_decreasing, improve_by_swaps
from bindloom.llm.word_tokens import WordTokenizer
from bindloom.llm.words import lengths_to_offsets
from bindloom.operators.joins import salted_join
from bindloom.operators.parallel import get_shuffle_partitions
from bindloom.operators.random_order import RANDOM_KEY, with_random_key
from bindloom.operators.tasks import ship_package
from bindloom.sources.scratch import materialize

# The dtype for decoding token ids from a ``tokens`` column with ``numpy.frombuffer``.
TOKEN_TYPE = np.dtype("<u4")

_PLACEMENT_COLUMNS = ("sequence_id", "offset")
_PIECE_COLUMNS = ("row", "length", RANDOM_KEY, "pool")
_POOLS_PER_MERGE = 16


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: maximum sequence length, end-of-document token id and pieces per pool."""

    sequence_length: int = 2048
    end_id: int = 0
    pool_pieces: int = 2**16
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.sequence_length, self.pool_pieces) < 1:
            raise ValueError("sequence_length and pool_pieces must be at least 1")

    def cut(self, token_ids: np.ndarray, token_counts: np.ndarray) -> pa.Array:
        """Split flat ``token_ids`` into serialized pieces per text, given each text's token count."""
        token_bytes = (
            np.insert(token_ids, np.cumsum(token_counts), self.end_id)
            .astype(TOKEN_TYPE)
            .tobytes()
        )
        byte_offsets = (
            lengths_to_offsets(token_counts + 1) * TOKEN_TYPE.itemsize
        ).tolist()
        step = self.sequence_length * TOKEN_TYPE.itemsize
        pieces = [
            [token_bytes[pos : min(pos + step, end)] for pos in range(start, end, step)]
            for start, end in zip(byte_offsets, byte_offsets[1:])
        ]
        return pa.array(pieces, pa.list_(pa.binary()))

    def place(self, pool: pa.Table) -> pa.Table:
        """Bin-pack a pool, adding ``sequence_id``, ``offset`` and ``is_open`` to each piece."""
        initial_bins = best_fit_decreasing(
            pool["length"].to_numpy().tolist(), self.sequence_length
        )
        first_sequence_id = pool["pool"][0].as_py() << 32
        return self._improved(
            pool, initial_bins, first_sequence_id + np.arange(len(initial_bins))
        )

    def merge(self, pool: pa.Table) -> pa.Table:
        """Repack the open sequences of several pools like ``place``, without adding sequences."""
        pool = pool.sort_by([(name, "ascending") for name in _PLACEMENT_COLUMNS])
        sequence_ids, starts = np.unique(
            pool["sequence_id"].to_numpy(), return_index=True
        )
        sequences = np.split(pool["length"].to_numpy(), starts[1:])
        return self._improved(
            pool, [lengths.tolist() for lengths in sequences], sequence_ids
        )

    def _improved(
        self, pool: pa.Table, initial_bins: list[Bin], sequence_ids: np.ndarray
    ) -> pa.Table:
        bins = improve_by_swaps(initial_bins, self.sequence_length)
        lengths = np.array([*chain.from_iterable(bins)])
        piece_counts = np.array([*map(len, bins)])
        starts = np.cumsum(lengths) - lengths
        bin_indices = np.repeat(np.arange(len(bins)), piece_counts)
        offsets = starts - starts[lengths_to_offsets(piece_counts)[bin_indices]]
        # Match pieces to slots by length: the k-th shortest piece gets the k-th shortest slot.
        pieces = pool.select(_PIECE_COLUMNS).sort_by(
            [("length", "ascending"), (RANDOM_KEY, "ascending")]
        )
        order = np.argsort(lengths, kind="stable")
        placements = [
            sequence_ids[bin_indices[order]],
            offsets[order],
            self._stay_open(bins)[bin_indices[order]],
        ]
        return pa.table(
            [*pieces.columns, *placements],
            [*_PIECE_COLUMNS, *_PLACEMENT_COLUMNS, "is_open"],
        )

    def _stay_open(self, bins: list[Bin]) -> np.ndarray:
        """Flag the emptiest bins as open, capped so that a merged pool stays near ``pool_pieces``."""
        token_counts = np.array([*map(sum, bins)])
        piece_counts = np.array([*map(len, bins)])
        emptiest_first = np.argsort(token_counts, kind="stable")
        pieces_before = np.empty_like(piece_counts)
        pieces_before[emptiest_first] = lengths_to_offsets(
            piece_counts[emptiest_first]
        )[:-1]
        is_within_limit = pieces_before * _POOLS_PER_MERGE < self.pool_pieces
        return is_within_limit & (token_counts < self.sequence_length)


def chunk_documents(
    docs: DataFrame, tokenizer: WordTokenizer, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize documents and split them into pieces, without a shuffle.

    Each piece has ``doc_id``, ``piece``, ``start``, ``length`` and ``tokens``. A document consists of
    the token ids of its full text followed by ``end_id``, so null or empty text yields one token.
    Only documents longer than a sequence are split, and all their pieces but the last are full
    length. Every row is treated as a document, including duplicates and rows with a null id. Other
    columns are ignored. Empty input returns an empty DataFrame.
    """

    def tokenize_and_chunk(texts: pa.Array) -> pa.Array:
        return config.cut(*tokenizer.encode(texts))

    pieces = make_sliced_udf(
        docs.sparkSession, lambda: tokenize_and_chunk, "array<binary>"
    )(text_or_empty())
    return (
        docs.select("doc_id", pieces.alias("pieces"))
        .select("doc_id", posexplode("pieces").alias("piece", "tokens"))
        .select(
            "doc_id",
            "piece",
            (col("piece").cast("bigint") * config.sequence_length).alias("start"),
            (F.length("tokens") / TOKEN_TYPE.itemsize).cast("bigint").alias("length"),
            "tokens",
        )
    )


def _pack_by_pool(
    pieces: DataFrame, n_pools: int, pack_fn: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Group pieces by ``pool`` modulo ``n_pools`` and apply ``pack_fn`` to each group."""
    placeholders = {name: lit(0).cast("bigint") for name in _PLACEMENT_COLUMNS} | {
        "is_open": lit(False)
    }
    pooled = pieces.withColumn("pool", pmod("pool", lit(n_pools)).cast("int"))
    return (
        pooled.repartitionById(
            min(n_pools, get_shuffle_partitions(pieces.sparkSession)), "pool"
        )
        .groupBy("pool")
        .applyInArrow(
            lambda pool: pack_fn(pool),
            pooled.select(*_PIECE_COLUMNS).withColumns(placeholders).schema,
        )
    )


def _merged(placements: DataFrame, n_pools: int, config: PackingConfig) -> DataFrame:
    """Recursively merge pools and repack their open sequences, returning the final placements."""
    if n_pools == 1:
        return placements
    placements = materialize(placements)
    n_merged_pools = math.ceil(n_pools / _POOLS_PER_MERGE)
    repacked = _pack_by_pool(placements.where("is_open"), n_merged_pools, config.merge)
    return placements.where(~col("is_open")).union(
        _merged(repacked, n_merged_pools, config)
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Assign each row a ``sequence_id`` and a contiguous, zero-based ``offset`` based on ``length``.

    Placements depend on row content, not on input partitioning. Duplicate rows are placed separately
    and distributed across pools like any other rows. All columns are shuffled through the pools, so
    drop wide ones first. Existing ``sequence_id`` and ``offset`` columns are overwritten. A length
    that is null, below 1 or above ``sequence_length`` raises an error. Empty input returns an empty
    DataFrame.
    """
    spark = pieces.sparkSession
    length = col("length").cast("bigint")
    ship_package(spark)
    length_error = raise_error(
        f"a piece must have 1 to {config.sequence_length} tokens"
    )
    validated_length = when(
        length.between(1, config.sequence_length), length
    ).otherwise(length_error)
    rows = pieces.drop(*_PLACEMENT_COLUMNS).select(
        struct("*").alias("row"), validated_length.alias("length")
    )
    rows = materialize(rows)

    n_pools = max(1, math.ceil(rows.count() / config.pool_pieces))
    keyed = with_random_key(rows, config.seed).withColumn("pool", col(RANDOM_KEY))
    placements = _pack_by_pool(keyed, n_pools, config.place)
    return _merged(placements, n_pools, config).select("row.*", *_PLACEMENT_COLUMNS)


def pack_documents(
    docs: DataFrame, tokenizer: WordTokenizer, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return one row per sequence, with ``sequence_id``, unpadded ``tokens`` and ordered ``pieces``.

    Each piece has an ``offset`` and ``length`` for building attention masks, plus the ``doc_id`` and
    ``start`` that locate it in the source document. See ``chunk_documents`` for edge cases.
    """
    chunked = chunk_documents(docs, tokenizer, config)
    pieces = materialize(chunked.withColumn("digest", md5("tokens")))
    join_key = struct("doc_id", "start", "digest").alias("identity")
    placements = assign_pieces_to_sequences(pieces.select(join_key, "length"), config)
    piece_tokens = pieces.select(join_key, "tokens").distinct()
    placed_pieces = salted_join(
        materialize(placements), piece_tokens, ["identity"], "inner"
    )

    piece = struct("offset", "length", "identity.doc_id", "identity.start")
    sorted_pieces = sort_array(collect_list(struct(piece.alias("piece"), "tokens")))
    tokens = aggregate(col("members.tokens"), lit(b""), lambda acc, x: concat(acc, x))
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("members"))
        .select(
            "sequence_id", tokens.alias("tokens"), col("members.piece").alias("pieces")
        )
    )
