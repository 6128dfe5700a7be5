"""Tests for byte-level BPE: parity with tiktoken IDs and tokenizers offsets, and round trips."""

import base64
import hashlib
import os
import random
from pathlib import Path

import pytest
import tiktoken
from tokenizers import Tokenizer

from bindloom.llm.bpe import DEFAULT_RANK_FILE, BytePairEncoding
from bindloom.llm.queries import token_round_trip
from bindloom.sources.datasets import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    write_data_folder,
    documents,
)
from tests.support import assert_rows, executed_plan

PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def by_rank():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "ranks", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def encoding():
    return BytePairEncoding.from_ranks()


def make_random_strings(count):
    parts = [*"    \n\n\t\r'''.,-1aaestA\x1c\x85\xa0 　«éжあ漢😀²", "ll", "re", "the"]
    rng = random.Random(0)
    return ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(count)]


def test_token_ids_match_tiktoken_and_round_trip(spark, tmp_path, by_rank):
    texts = [*EDGE_CASE_TEXTS, *make_random_strings(5000)]
    expected = []
    for doc_id, text in enumerate(texts):
        ids = by_rank.encode_ordinary(text or "")
        contents = ",".join(map(str, ids)), text or ""
        digests = [hashlib.sha256(content.encode()).hexdigest() for content in contents]
        expected.append((doc_id, len(ids), *digests))
    folder = write_data_folder(tmp_path, documents=documents(spark, texts))
    assert_rows(token_round_trip(spark, folder), expected)


def test_offsets_match_tokenizer_on_unsplit_text(spark, encoding):
    tokenizer = Tokenizer.from_str(encoding.definition)
    encoded_df = encoding.encode(documents(spark, make_random_strings(500)))
    assert "Exchange" not in executed_plan(encoded_df)
    for row in encoded_df.collect():
        assert (
            list(zip(row.token_starts, row.token_ends))
            == tokenizer.encode(row.text).offsets
        )


def test_decode_handles_partial_characters_and_unknown_ids(spark, encoding, by_rank):
    ids = [by_rank.encode_single_token(bytes([byte])) for byte in "a🧪".encode()]
    id_lists = [ids, ids[:3], [ids[0], -1, None, 10**6], [], None]
    decoded_df = encoding.decode(
        create_literal_df(spark, enumerate(id_lists), "n int, token_ids array<int>")
    )
    assert [row[2:] for row in collect_sorted_by_id(decoded_df)] == [
        ("a🧪".encode(), "a🧪", True),
        ("a🧪".encode()[:3], "a�", False),
        ("a���".encode(), "a���", True),
        (b"", "", True),
        (b"", "", True),
    ]


def test_rejects_vocabulary_with_missing_bytes(tmp_path):
    (tmp_path / "short.tiktoken").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairEncoding.from_ranks(f"{tmp_path}/short.tiktoken")
