"""Byte-level BPE: encode text to token ids with character offsets, and decode ids to text.

The tokenizers library performs the merges. Words repeat heavily, so each batch is first split at
guaranteed token boundaries, and only distinct words missing from the worker's cache are tokenized.
"""

import base64
import functools
import json
import math
import os
from dataclasses import dataclass, field
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, is_valid_utf8, make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from bindloom.llm.batches import make_sliced_udf, text_or_empty
from bindloom.llm.columns import with_struct_fields

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

_TOKENS_SCHEMA = "token_ids array<int>, token_starts array<int>, token_ends array<int>"
_WORDS_PER_CALL = 512
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 32
_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()

# Byte-to-character table: printable Latin-1 bytes map to themselves, the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_BYTE_TO_CHARACTER = {
    byte: 0x100 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}
_CHARACTER_TO_BYTE = {character: byte for byte, character in _BYTE_TO_CHARACTER.items()}

_IS_ASCII_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# Possible UTF-8 lead bytes of a Unicode whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*b"\t\n\v\f\r ", 0xC2, 0xE1, 0xE2, 0xE3]
)


def to_byte_level_string(token: bytes) -> str:
    """Convert bytes to their string representation in a byte-level vocabulary."""
    return token.decode("latin-1").translate(_BYTE_TO_CHARACTER)


def _find_last_merge(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Return the pair whose merge by rank produces ``token``, or more parts if no merge does."""
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        pairs = enumerate(pairwise(parts))
        rank, i = min(
            (ranks.get(left + right, math.inf), i) for i, (left, right) in pairs
        )
        if rank == math.inf:
            break
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


@functools.lru_cache(maxsize=2)
def _build_tokenizer_json(rank_file: bytes) -> str:
    lines = map(bytes.split, filter(None, rank_file.splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    splits = (_find_last_merge(token, ranks) for token in sorted(ranks, key=ranks.get))
    merges = [
        (to_byte_level_string(parts[0]), to_byte_level_string(parts[1]))
        for parts in splits
        if len(parts) == 2
    ]
    vocabulary = {to_byte_level_string(token): rank for token, rank in ranks.items()}
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer.to_str()


def _to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit them."""
    values = values.cast(pa.binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets where splitting neither breaks nor changes a match of the split pattern.

    Within a text, these fall between an ASCII letter and an ASCII non-letter, and before a word's
    leading space.
    """
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[text_offsets] = True
    is_letter = _IS_ASCII_LETTER.take(data)
    next_bytes = data[1:]
    is_boundary = is_text_boundary.copy()
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (next_bytes < 0x80)
    precedes_word = ~_IS_WHITESPACE_LEAD_BYTE.take(next_bytes) & ~is_text_boundary[1:-1]
    is_boundary[:-2] |= (data[:-1] == 0x20) & precedes_word
    return np.flatnonzero(is_boundary)


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int32)
    np.cumsum(lengths, dtype=np.int32, out=offsets[1:])
    return offsets


@functools.lru_cache(maxsize=1)
def _build_token_bytes(definition: str) -> pa.Array:
    """Build the id-to-bytes lookup table, with a final U+FFFD entry for unknown ids."""
    vocabulary = json.loads(definition)["model"]["vocab"]
    tokens = [_REPLACEMENT_BYTES] * (max(vocabulary.values()) + 2)
    for token, token_id in vocabulary.items():
        tokens[token_id] = token.translate(_CHARACTER_TO_BYTE).encode("latin-1")
    return pa.array(tokens, pa.binary())


def _decode_ids(tokens: pa.Array, id_lists: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    unknown_id = len(tokens) - 1
    ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
    data, token_offsets = _to_bytes_and_offsets(tokens.take(ids))
    row_offsets = _lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    return _to_binary_array(data, token_offsets[row_offsets])


class _CachingEncoder:
    """A tokenizer with a word-to-ids cache that each worker reuses across tasks."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._token_lengths = pc.binary_length(
            _build_token_bytes(definition)
        ).to_numpy()
        self._tokenizer = Tokenizer.from_str(definition)
        self._known: dict[bytes, bytes] = {}

    def _merged(self, words: list[bytes]) -> list[bytes]:
        sequence = [word.decode() for word in words]
        (encoding,) = self._tokenizer.encode_batch_fast(
            [sequence], is_pretokenized=True
        )
        ids = np.array(encoding.ids, np.int32)
        word_offsets = _lengths_to_offsets(np.fromiter(map(len, words), np.int32))
        id_offsets = np.searchsorted(
            _lengths_to_offsets(self._token_lengths[ids]), word_offsets
        )
        return _to_binary_array(
            ids.view(np.uint8), id_offsets * ids.itemsize
        ).to_pylist()

    def _packed_ids(self, words: list[bytes]) -> pa.Array:
        if len(self._known) > _MAX_CACHED_WORDS:
            # Frequent words tend to be cached early, so evict the newer half.
            self._known = dict(islice(self._known.items(), _MAX_CACHED_WORDS // 2))
        packed = list(map(self._known.get, words))
        cache_misses = (i for i, ids in enumerate(packed) if ids is None)
        while indices := list(islice(cache_misses, _WORDS_PER_CALL)):
            for i, ids in zip(indices, self._merged([words[i] for i in indices])):
                packed[i] = ids
                if len(words[i]) <= _MAX_CACHED_WORD_LENGTH:
                    self._known[words[i]] = ids
        return pa.array(packed, pa.binary())

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        data, text_offsets = _to_bytes_and_offsets(texts)
        words = _to_binary_array(
            data, _find_word_boundaries(data, text_offsets)
        ).dictionary_encode()
        packed = self._packed_ids(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids = _to_bytes_and_offsets(packed.take(words.indices))[0].view(np.int32)

        # The tokens concatenate to the input bytes, so their lengths determine their offsets.
        token_offsets = _lengths_to_offsets(self._token_lengths.take(ids))
        row_offsets = np.searchsorted(token_offsets, text_offsets).astype(np.int32)
        char_offsets = _lengths_to_offsets(data & 0xC0 != 0x80)
        text_char_starts = np.repeat(
            char_offsets[text_offsets[:-1]], np.diff(row_offsets)
        )
        starts = char_offsets[1:].take(token_offsets[:-1]) - 1 - text_char_starts
        ends = char_offsets.take(token_offsets[1:]) - text_char_starts
        arrays = [
            pa.ListArray.from_arrays(row_offsets, values)
            for values in (ids, starts, ends)
        ]
        return pa.StructArray.from_arrays(
            arrays, ["token_ids", "token_starts", "token_ends"]
        )


@functools.lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    return _CachingEncoder(definition)


@dataclass(frozen=True)
class BytePairEncoding:
    """Byte-level BPE with the GPT-2 split pattern. Encoding and decoding need no shuffle."""

    definition: str = field(repr=False)

    @classmethod
    def from_ranks(cls, path: str | None = None) -> "BytePairEncoding":
        """Load a tiktoken rank file, by default ``DEFAULT_RANK_FILE`` in $TOKENIZER_DIR.

        The vocabulary is serialized with the job, so executors do not need the file.
        """
        rank_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
        return cls(_build_tokenizer_json(rank_path.read_bytes()))

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add ``token_ids`` and the character offsets ``token_starts`` and ``token_ends``.

        Offsets count code points and ends are exclusive; tokens that share a character both cover
        it. There are no special tokens. Each row is encoded independently, without truncation or
        deduplication; a null or empty text yields empty arrays.

        Existing columns with these names are overwritten. Empty input yields empty output.
        """
        encode_udf = make_sliced_udf(
            docs.sparkSession, lambda: _get_encoder(self.definition), _TOKENS_SCHEMA
        )
        return with_struct_fields(docs, encode_udf(text_or_empty()))

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Add the ``encode`` columns and ``decoded_bytes``, using one Python worker per task."""

        def encode_and_decode(texts: pa.Array) -> pa.StructArray:
            tokens = pa.RecordBatch.from_struct_array(
                _get_encoder(self.definition)(texts)
            )
            decoded = _decode_ids(
                _build_token_bytes(self.definition), tokens["token_ids"]
            )
            return tokens.append_column("decoded_bytes", decoded).to_struct_array()

        schema = f"{_TOKENS_SCHEMA}, decoded_bytes binary"
        round_trip_udf = make_sliced_udf(
            docs.sparkSession, lambda: encode_and_decode, schema
        )
        return with_struct_fields(docs, round_trip_udf(text_or_empty()))

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into ``decoded_bytes``, ``decoded_text`` and ``is_valid_utf8``.

        Bytes are concatenated before UTF-8 decoding, which restores characters split across
        tokens. An incomplete character is preserved in the bytes and becomes U+FFFD in the text.
        A null or unknown id decodes as U+FFFD, and a null array as empty.

        Existing columns with these names are overwritten. Empty input yields empty output.
        """
        decoder = functools.partial(_decode_ids, _build_token_bytes(self.definition))
        decode_udf = make_sliced_udf(df.sparkSession, lambda: decoder, "binary")
        text = col("decoded_bytes").cast("string")
        return df.withColumn("decoded_bytes", decode_udf("token_ids")).withColumns(
            {
                "decoded_text": make_valid_utf8(text),
                "is_valid_utf8": is_valid_utf8(text),
            }
        )
