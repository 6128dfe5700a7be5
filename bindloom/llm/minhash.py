"""Near-duplicate detection using MinHash LSH over word shingles.

1. Sketch every text in one pass, and deduplicate documents with identical shingle sets.
2. Hash each signature band to a bucket, and pick the bucket's most central member as its leader.
   Buckets with the same leader form a candidate group, so documents that share a bucket also share
   a group.
3. Compare each group in blocks of bounded size, first by signature and then by full shingle set.
   The leader is replicated to every block, which connects a duplicate cluster of any size in
   linear time.
4. In multi-block groups, compare the documents still outside the largest component (the probes)
   with all other members, tile by tile. Bucket sizes are never capped.
5. If a group has many probes, as with pages built from one template, first use shared shingle counts
   to prune documents that cannot reach the threshold with any other component. Pruning introduces
   no false negatives.
"""

import functools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from bindloom.llm.batches import map_text, text_or_empty
from bindloom.llm.columns import (
    hint_shuffle_hash,
    unused_column_name,
    with_struct_fields,
)
from bindloom.llm.components import connected_components, union_labels
from bindloom.llm.tiles import TILE_KEY, deal_to_tiles, get_tile_row_indices
from bindloom.operators.joins import Lookup, salted_join
from bindloom.operators.parallel import get_shuffle_partitions, estimate_task_count
from bindloom.sources.scratch import materialize, materialize_with_cleanup

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_STEP = 512
_BLOCK_BYTES = 2**21
# Reject a pair whose signature agreement is this many standard deviations below the threshold.
_SIGNATURE_MARGIN = 5.5
# Counting a group's shingles shuffles about as many bytes as comparing it with this many blocks.
_MIN_BLOCKS_FOR_PRUNING = 4


def _combine_hashes(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> 29)) * _HASH_MULTIPLIER + next_hashes


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Two texts are linked if the Jaccard similarity
    of their shingle sets is at least ``min_percent``. With the default bands, the false negative
    rate is three per million at exactly 80% similarity and two per billion at 85%.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 42
    band_width: int = 6
    block_rows: int = 256
    seed: int = 42

    @functools.cached_property
    def _hash_functions(self) -> tuple[np.ndarray, np.ndarray]:
        shape = (2, self.bands * self.band_width, 1)
        multipliers, increments = np.random.default_rng(self.seed).integers(
            0, 2**32, shape, np.uint32
        )
        return multipliers | 1, increments

    def shingles(self, text: str) -> set[tuple[bytes, ...]]:
        """Return the full shingle set of a text."""
        words = text.encode().lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def _shingle_hashes(self, text: str) -> np.ndarray:
        words = text.encode().lower().split()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        )
        hashes = word_hashes
        for offset in range(1, min(self.shingle_words, len(words))):
            hashes = _combine_hashes(hashes[:-1], word_hashes[offset:])
        hashes = np.sort(hashes)
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def shingle_keys(self, text: str) -> np.ndarray:
        """Return the distinct shingles of a text as signed 64-bit hashes."""
        return self._shingle_hashes(text).view(np.int64)

    def _minima(self, hashes: np.ndarray) -> np.ndarray:
        """Compute the minimum of each universal hash function ``a * key + b`` modulo 2**32."""
        multipliers, increments = self._hash_functions
        min_hashes = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
        keys = (hashes >> 32).astype(np.uint32)
        for start in range(0, len(keys), _SHINGLES_PER_STEP):
            values = multipliers * keys[start : start + _SHINGLES_PER_STEP]
            values += increments
            np.minimum(min_hashes, values.min(axis=1), out=min_hashes)
        return min_hashes

    def sketch(self, text: str) -> tuple[int, bytes | None, np.ndarray | None]:
        """Return the shingle count, a fingerprint of the shingle set and the LSH bucket per band."""
        hashes = self._shingle_hashes(text)
        if not len(hashes):
            return 0, None, None
        buckets = np.arange(self.bands, dtype=np.uint64)
        for min_hashes in self._minima(hashes).reshape(self.band_width, self.bands):
            buckets = _combine_hashes(buckets, min_hashes)
        return (
            len(hashes),
            xxhash.xxh3_128_digest(hashes.tobytes()),
            buckets.view(np.int64),
        )

    def signature(self, text: str) -> bytes:
        """Return the low byte of each MinHash value. Equal values always match; others may collide."""
        return self._minima(self._shingle_hashes(text)).astype(np.uint8).tobytes()

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Return spanning edges for the near-duplicate pairs between the two sides of a tile."""
        n_hashes = self.bands * self.band_width
        threshold = self.min_percent / 100
        stddev = math.sqrt(n_hashes * threshold * (1 - threshold))
        min_agreement = n_hashes * threshold - _SIGNATURE_MARGIN * stddev
        signatures = np.frombuffer(b"".join(tile["signature"].to_pylist()), np.uint8)
        signatures = signatures.reshape(-1, n_hashes)
        get_shingles = functools.cache(
            lambda row: self.shingles(tile["text"][row].as_py())
        )

        def is_near_duplicate(left: set, right: set) -> bool:
            n_shared = len(left & right)
            return 100 * n_shared >= self.min_percent * (
                len(left) + len(right) - n_shared
            )

        initial_labels = tile["component_id"].to_numpy()
        labels = initial_labels.copy()
        probe_rows, candidate_rows = get_tile_row_indices(tile)
        for row in probe_rows:
            candidate_rows = candidate_rows[candidate_rows != row]
            unlinked_rows = candidate_rows[labels[candidate_rows] != labels[row]]
            agreement = np.count_nonzero(
                signatures[unlinked_rows] == signatures[row], axis=1
            )
            for other in unlinked_rows[agreement >= min_agreement]:
                if labels[other] != labels[row] and is_near_duplicate(
                    get_shingles(row), get_shingles(other)
                ):
                    union_labels(labels, [row, other])
        is_relabeled = labels != initial_labels
        return pa.table(
            {"node": initial_labels[is_relabeled], "component_id": labels[is_relabeled]}
        )


def _build_candidate_groups(representatives: DataFrame) -> DataFrame:
    """Return ``leader`` and ``doc_id`` for documents that share a bucket with another document."""
    doc_buckets = representatives.select("doc_id", explode("buckets").alias("bucket"))
    # Materialize so that adaptive query execution (AQE) can split the join on a skewed bucket.
    bucket_sizes = materialize(
        doc_buckets.groupBy("bucket").count().where(col("count") > 1)
    )
    # An original has more bucket collisions than any of its edited copies, so it becomes the leader.
    total_bucket_size = F.sum("count").over(Window.partitionBy("doc_id"))
    leader_score = (total_bucket_size + xxhash64("doc_id") / 2.0**64).alias("standing")
    members = materialize(
        doc_buckets.join(bucket_sizes, "bucket").select(
            "bucket", "doc_id", leader_score
        )
    )
    leaders = members.groupBy("bucket").agg(
        max_by("doc_id", "standing").alias("leader")
    )
    return (
        salted_join(members, leaders, ["bucket"], "inner")
        .select("leader", "doc_id")
        .distinct()
    )


def _load_candidates(
    texts: DataFrame, groups: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return each group member's text, signature and ``load`` (the fraction of a block it uses)."""
    size_fraction = least(octet_length("text") / _BLOCK_BYTES, lit(1))
    load = greatest(size_fraction, lit(1 / minhash.block_rows))
    signature = map_text(texts.sparkSession, minhash.signature, "binary")
    members = texts.join(hint_shuffle_hash(groups), "doc_id", "left_semi").distinct()
    return members.withColumns({"load": load, "signature": signature})


def _find_tile_edges(
    tiles: DataFrame, candidates: DataFrame, minhash: MinHash, n_tasks: int
) -> DataFrame:
    """Find each tile's edges. Small tiles can be expensive, so AQE must not coalesce their partitions."""
    tile_rows = tiles.join(candidates.drop("load"), "doc_id").drop("doc_id")
    by_tile = tile_rows.repartition(n_tasks, "leader", *TILE_KEY).groupBy(
        "leader", *TILE_KEY
    )
    edge_schema = "node bigint, component_id bigint"
    return by_tile.applyInArrow(lambda tile: minhash.link_tile(tile), edge_schema)


def _assign_blocks_with_leader(members: DataFrame, large_groups: Lookup) -> DataFrame:
    n_blocks = coalesce("n_blocks", lit(1))
    hashed_block = array(pmod(xxhash64("leader", "doc_id"), n_blocks))
    is_leader = col("doc_id") == col("leader")
    blocks = when(is_leader, sequence(lit(0), n_blocks - 1)).otherwise(hashed_block)
    return (
        large_groups.attach(members, ["leader"])
        .select("leader", "doc_id", explode(blocks).alias("block"))
        .withColumns(
            {"component_id": col("doc_id"), **dict.fromkeys(TILE_KEY, col("block"))}
        )
    )


def _with_component_ids(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


def _mark_probes(members: DataFrame) -> DataFrame:
    component_sizes = members.groupBy("leader", "component_id").count()
    largest_component = F.max(struct("count", "component_id"))["component_id"].alias(
        "main"
    )
    joined = Lookup(component_sizes.groupBy("leader").agg(largest_component)).attach(
        members, ["leader"]
    )
    return joined.withColumn("is_probe", col("component_id") != col("main")).drop(
        "main"
    )


def find_linkable_documents(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the ``doc_id`` of each text that could match a text with a different ``component_id``.

    Only shingles that occur in multiple components can contribute to such a match. At threshold t,
    they must make up at least t of both shingle sets and 2t / (1 + t) of the smaller one.
    ``may_be_smaller`` flags the documents that meet this stricter bound.
    """
    keys = map_text(texts.sparkSession, minhash.shingle_keys, "array<bigint>").alias(
        "keys"
    )
    shingle_sets = materialize(
        texts.select("doc_id", "component_id", F.hash("text").alias("text"), keys)
    )
    shingles = shingle_sets.withColumns(
        {"size": size("keys"), "key": explode("keys")}
    ).drop("keys")
    is_shared = (F.min("component_id") < F.max("component_id")).alias("is_shared")
    shared_keys = Lookup(
        shingles.groupBy("key").agg(is_shared).where("is_shared").select("key")
    )
    overlaps = (
        shared_keys.attach(shingles, ["key"], "inner")
        .groupBy("doc_id", "text", "size")
        .count()
    )

    n_shared = col("count")
    n_shingles = col("size").cast("bigint")
    min_percent = minhash.min_percent
    may_be_smaller = bool_or(
        (100 + min_percent) * n_shared >= 2 * min_percent * n_shingles
    )
    linkable = overlaps.where(100 * n_shared >= min_percent * n_shingles)
    return linkable.groupBy("doc_id").agg(may_be_smaller.alias("may_be_smaller"))


def _prune_candidate_groups(
    members: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Filter groups with many probes to the documents returned by ``find_linkable_documents``."""
    probe_loads = (
        members.where("is_probe")
        .groupBy("leader")
        .agg(F.sum("load").alias("probe_load"))
    )
    expensive_groups = Lookup(
        probe_loads.where(col("probe_load") > _MIN_BLOCKS_FOR_PRUNING)
    )
    if expensive_groups.table.isEmpty():
        return members

    marked = expensive_groups.attach(members, ["leader"])
    is_expensive = col("probe_load").isNotNull()
    docs_to_check = (
        marked.where(is_expensive).select("doc_id", "component_id").distinct()
    )
    linkable = find_linkable_documents(
        candidates.join(hint_shuffle_hash(docs_to_check), "doc_id"), minhash
    )
    remaining = materialize(marked.where(is_expensive).join(linkable, "doc_id"))
    # Every missing edge touches both an ``is_probe`` row and a ``may_be_smaller`` row, so either
    # flag can select the probes. Use whichever selects fewer.
    use_smaller_sets = (count_if("may_be_smaller") < count_if("is_probe")).alias(
        "are_fewer"
    )
    with_strategy = Lookup(remaining.groupBy("leader").agg(use_smaller_sets)).attach(
        remaining, ["leader"]
    )
    is_probe = when(col("are_fewer"), col("may_be_smaller")).otherwise(col("is_probe"))
    pruned = with_strategy.withColumn("is_probe", is_probe).select(members.columns)
    return marked.where(~is_expensive).select(members.columns).union(pruned)


def _find_components(
    texts: DataFrame, representatives: DataFrame, minhash: MinHash
) -> DataFrame:
    groups = materialize(_build_candidate_groups(representatives))
    candidates = materialize(_load_candidates(texts, groups, minhash))
    members = groups.join(candidates.select("doc_id", "load"), "doc_id")
    block_counts = members.groupBy("leader").agg(ceil(F.sum("load")).alias("n_blocks"))
    large_groups = Lookup(block_counts.where(col("n_blocks") > 1))

    blocks = _assign_blocks_with_leader(groups, large_groups)
    components = connected_components(
        _find_tile_edges(blocks, candidates, minhash, estimate_task_count(candidates))
    )
    if large_groups.table.isEmpty():
        return components

    large_group_members = large_groups.attach(members, ["leader"], "inner").drop(
        "n_blocks"
    )
    marked = _mark_probes(
        materialize(_with_component_ids(large_group_members, components))
    )
    tiles = deal_to_tiles(
        _prune_candidate_groups(marked, candidates, minhash), "leader", "doc_id"
    )
    new_edges = materialize(
        _find_tile_edges(
            tiles, candidates, minhash, get_shuffle_partitions(texts.sparkSession)
        )
    )
    return (
        components
        if new_edges.isEmpty()
        else connected_components(components.union(new_edges))
    )


def cluster_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Null
    or blank texts match nothing. Rows with a null id also match nothing; they are kept and have a
    null component. Duplicate rows get the same result. Different texts with the same id share their
    near-duplicate edges, but an exact duplicate of an earlier text is evaluated independently.
    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    sketch_schema = "n_shingles bigint, fingerprint binary, buckets array<bigint>"
    sketched = with_struct_fields(
        texts, map_text(docs.sparkSession, minhash.sketch, sketch_schema)
    )
    sketches = materialize(sketched.drop("text"))
    representatives = materialize(
        sketches.dropna(subset=["doc_id", "fingerprint"])
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("doc_id"), first("buckets").alias("buckets"))
    )
    clusters = _with_component_ids(
        representatives, _find_components(texts, representatives, minhash)
    )
    joined = salted_join(
        sketches.drop("buckets"),
        clusters.select("fingerprint", "component_id"),
        ["fingerprint"],
    )
    component_id = when(col("doc_id").isNotNull(), coalesce("component_id", "doc_id"))
    is_kept = component_id.eqNullSafe(col("doc_id"))
    return joined.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows kept by ``cluster_near_duplicates``, deduplicated and with all columns.

    Rows are dropped by id: if an id has several texts and any is a duplicate, all are dropped.
    """
    duplicate_id_col = unused_column_name(docs)
    clusters = materialize_with_cleanup(
        docs.sparkSession, lambda: cluster_near_duplicates(docs, minhash)
    )
    duplicate_ids = clusters.where(~col("kept")).select(
        col("doc_id").alias(duplicate_id_col)
    )
    retained = docs.join(
        hint_shuffle_hash(duplicate_ids),
        col("doc_id") == col(duplicate_id_col),
        "left_anti",
    )
    return retained.dropDuplicates(["doc_id", "text"])
