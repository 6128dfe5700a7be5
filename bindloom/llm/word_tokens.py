"""Encode text with a byte-level tokenizer that lowercases, drops whitespace and marks word ends.

Such a tokenizer encodes each word independently. Words repeat heavily, so only distinct words that
miss the worker's cache are sent to the tokenizers library. Normalization and pre-tokenization take
most of its time, and letter-only words need neither, so those are batched directly to its model.
"""

import codecs
import functools
import os
from dataclasses import dataclass, field
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from bindloom.llm.bpe import to_byte_level_string
from bindloom.llm.words import Words, lengths_to_offsets

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Each worker's cache has 2 ** _SLOT_BITS slots, each holding a word followed by its token ids.
_SLOT_BITS = 21
_SLOT_BYTES, _WORD_BYTES = 56, 24
# Odd constants from SplitMix64, one for every eight bytes of a word.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_WORDS_PER_CALL = 256
# Latin-1 letters, and the ASCII punctuation that cannot form contractions or special tokens.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_MARKS = r"!-&(-/:-@\[-`{}~"
# A bare word has only lowercase letters. A plain word normalizes to bare words and punctuation.
_BARE_WORD = "^[a-zß-öø-ÿ]+$"
_PLAIN_WORD = f"^[{_MARKS}]*[{_LETTERS}][{_LETTERS}{_MARKS}]*$"
_BYTE_LEVEL_ALPHABET = to_byte_level_string(bytes(range(256)))
_SAMPLE_TEXT = " Two  Wörds,\n\tand more. "


def _pack_ids(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack flattened ``ids`` into one binary value per word, given the per-word ``counts``."""
    ids = ids.astype(np.uint32)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(counts * ids.itemsize)),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


class _WordCache:
    """Fixed-size, direct-mapped cache of token ids for short words. Collisions evict the old entry.

    Words are padded with spaces. Ids are stored as id + 1, so that zero can be used as padding.
    """

    def __init__(self, vocab_size: int):
        self._slots = np.zeros((2**_SLOT_BITS, _SLOT_BYTES), np.uint8)
        self._shift = np.uint64(64 - _SLOT_BITS)
        self._id_type = np.min_scalar_type(vocab_size)

    @staticmethod
    def keys(words: pa.Array) -> np.ndarray:
        """Return one row of bytes per word, ending in a space unless it is too long to cache."""
        padded = pc.ascii_rpad(words, _WORD_BYTES).cast(pa.binary())
        data_buffer = pc.binary_slice(padded, 0, _WORD_BYTES).buffers()[2]
        return np.frombuffer(data_buffer, np.uint8, len(words) * _WORD_BYTES).reshape(
            -1, _WORD_BYTES
        )

    def _places(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys.view(np.uint64) @ _HASH_MULTIPLIERS
        return (
            (hashes ^ hashes >> np.uint64(32)) * _HASH_MULTIPLIERS[0] >> self._shift
        ).astype(np.intp)

    def recall(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the count per word, which is 0 on a cache miss."""
        slots = self._slots.take(self._places(keys), axis=0)
        is_hit = (slots[:, :_WORD_BYTES].view(np.uint64) == keys.view(np.uint64)).all(
            axis=1
        )
        stored_ids = slots[:, _WORD_BYTES:].view(self._id_type) * is_hit[:, None]
        return stored_ids[stored_ids > 0] - 1, np.count_nonzero(stored_ids, axis=1)

    def remember(self, keys: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        """Cache the words that fit in a slot together with their token ids."""
        max_ids = (_SLOT_BYTES - _WORD_BYTES) // self._id_type.itemsize
        is_cacheable = (keys[:, -1] == ord(" ")) & (counts <= max_ids)
        stored_ids = np.zeros((is_cacheable.sum(), max_ids), self._id_type)
        stored_ids[np.arange(max_ids) < counts[is_cacheable, None]] = (
            ids[np.repeat(is_cacheable, counts)] + 1
        )
        slot_indices, first_indices = np.unique(
            self._places(keys[is_cacheable]), return_index=True
        )
        self._slots[slot_indices] = np.hstack(
            [keys[is_cacheable], stored_ids.view(np.uint8)]
        )[first_indices]


class _CachingEncoder:
    """A tokenizer and its word cache, reused across tasks on the same worker."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._whole = Tokenizer.from_str(definition)
        self._whole.no_truncation()
        self._whole.no_padding()
        self._bare = Tokenizer(self._whole.model)
        self._bare.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(
            to_byte_level_string(b" ")
        )
        self._suffix = getattr(self._whole.model, "end_of_word_suffix", None) or ""

        vocabulary = self._whole.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[*vocabulary.values()]] = [
            t.endswith(self._suffix) for t in vocabulary
        ]
        self._memory = _WordCache(len(self._ends_word))

    def agrees_on(self, text: str) -> bool:
        """Check that word-by-word encoding matches the library's encoding of the full text."""
        expected_ids = self._whole.encode(text, add_special_tokens=False).ids
        return bool(self._suffix) and self(pa.array([text]))[0].tolist() == expected_ids

    def _encode_any(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._whole.encode_batch_fast(
            words.to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return ids, np.fromiter(map(len, encodings), np.intp)

    def _encode_plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self(
            pc.replace_substring_regex(pc.utf8_lower(words), f"[{_MARKS}]+", r" \0 ")
        )

    def _encode_bare(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        offsets = np.append(
            np.arange(0, len(words), _WORDS_PER_CALL), len(words)
        ).astype(np.int32)
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, words.cast(pa.binary())), b" "
        )
        lines = (
            codecs.charmap_decode(line, "strict", _BYTE_LEVEL_ALPHABET)[0]
            for line in joined.to_pylist()
        )
        ids_by_line = (self._bare.encode_batch_fast([line])[0].ids for line in lines)
        ids = np.fromiter(chain.from_iterable(ids_by_line), np.uint32)
        return ids, np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        keys = _WordCache.keys(words)
        ids, counts = self._memory.recall(keys)
        chunks = [_pack_ids(ids, counts)]
        positions = np.arange(len(words))
        misses = np.where(counts == 0)[0]
        is_bare, is_plain = (
            np.asarray(pc.match_substring_regex(words.take(misses), pattern))
            for pattern in (_BARE_WORD, _PLAIN_WORD)
        )
        misses_by_encoder = {
            self._encode_bare: misses[is_bare],
            self._encode_plain: misses[is_plain & ~is_bare],
            self._encode_any: misses[~is_plain],
        }
        for encode, indices in misses_by_encoder.items():
            if len(indices):
                ids, counts = encode(words.take(indices))
                self._memory.remember(keys[indices], ids, counts)
                positions[indices] = sum(map(len, chunks)) + np.arange(len(indices))
                chunks.append(_pack_ids(ids, counts))
        return pa.concat_arrays(chunks).take(positions)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(texts)
        ids_by_word = self._packed_ids(words.distinct).take(words.ids)
        ids_by_text = pc.binary_join(
            pa.ListArray.from_arrays(words.bounds, ids_by_word), b""
        )
        ids = np.frombuffer(b"".join(ids_by_text.to_pylist()), np.uintc)
        return ids, pc.binary_length(ids_by_text).to_numpy() // ids.itemsize


@functools.lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    return _CachingEncoder(definition)


@dataclass(frozen=True)
class WordTokenizer:
    """A JSON definition for the tokenizers library, serialized to the executors with the job."""

    definition: str = field(repr=False)

    @classmethod
    def from_file(cls, path: str | None = None) -> "WordTokenizer":
        """Load a tokenizer definition, by default ``DEFAULT_TOKENIZER`` in $TOKENIZER_DIR."""
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        definition = file.read_text("utf-8")
        encoder = _get_encoder(definition)
        if not encoder.agrees_on(_SAMPLE_TEXT):
            expected_kind = "byte-level tokenizer that lower-cases, marks word ends and drops spaces"
            raise ValueError(f"{file} is no {expected_kind}")
        return cls(definition)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the count per text. No special tokens are added."""
        return _get_encoder(self.definition)(texts)
