"""Atom-level tokenization and token id encoding of SMILES strings."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    coalesce,
    concat,
    get,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    transform,
    when,
)

from bindloom.functions.scalars import ColumnOrName, as_column, complex_literal
from bindloom.schemas import SEQUENCE_LENGTH

# The atom-wise SMILES pattern of Schwaller et al. (2019). Unmatched text is skipped.
TOKEN_PATTERN = r"\[[^\]]+\]|Br?|Cl?|%[0-9]{2}|[NOSPFIbcnosp0-9().=#+\\/:~@?>*$-]"

# Special tokens prepended to the tokens of every vocabulary file, and their ids.
SPECIAL_TOKENS = ("[PAD]", "[MASK]", "[UNK]")
PAD_ID, MASK_ID, UNKNOWN_ID = range(3)

# Placeholder atom marking where a library molecule attaches to its DNA tag.
LINKER = "[Dy]"


def remove_linker(smiles: ColumnOrName) -> Column:
    """Replace every linker atom with hydrogen."""
    return replace(smiles, lit(LINKER), lit("[H]"))


def tokenize(smiles: ColumnOrName, pattern: str = TOKEN_PATTERN) -> Column:
    """Split a SMILES string into tokens, in order. A null string yields an empty array."""
    return regexp_extract_all(coalesce(smiles, lit("")), lit(pattern), 0)


def count_skipped_characters(smiles: ColumnOrName, tokens: ColumnOrName) -> Column:
    """Count the characters of the string that are not part of any token."""
    return F.length(smiles) - F.length(array_join(tokens, ""))


def token_ids(tokens: ColumnOrName, vocabulary: Sequence[str]) -> Column:
    """Map each token to its last index in ``vocabulary``, or to ``UNKNOWN_ID`` if absent."""
    ids = {token: index for index, token in enumerate(vocabulary)}
    # Spark map lookups are linear scans. Nearly all tokens are a single ASCII character,
    # so look those up in an array indexed by character code.
    ascii_ids = complex_literal(
        [ids.get(chr(code), UNKNOWN_ID) for code in range(128)], "array<int>"
    )
    multibyte_ids = complex_literal(
        {t: i for t, i in ids.items() if len(t.encode()) > 1}, "map<string,int>"
    )
    return transform(
        tokens,
        lambda token: when(
            octet_length(token) == 1, ascii_ids[F.ascii(token)]
        ).otherwise(coalesce(multibyte_ids[token], lit(UNKNOWN_ID))),
    )


def pad_or_truncate(ids: ColumnOrName, length: int = SEQUENCE_LENGTH) -> Column:
    """Truncate or right-pad the ids to exactly ``length``."""
    return F.slice(concat(ids, array_repeat(lit(PAD_ID), length)), 1, length)


def encode(
    smiles: ColumnOrName,
    vocabulary: Sequence[str] | None,
    length: int = SEQUENCE_LENGTH,
) -> Column:
    """Encode a molecule as fixed-length token ids, or as all padding without a vocabulary."""
    if vocabulary is None:
        return array_repeat(lit(PAD_ID), length)
    return pad_or_truncate(token_ids(tokenize(smiles), vocabulary), length)


def padding_mask(ids: ColumnOrName) -> Column:
    """Return a boolean array that is true at padding positions."""
    return transform(ids, lambda token_id: token_id == PAD_ID)


def decode(ids: ColumnOrName, vocabulary: Sequence[str]) -> Column:
    """Decode ids to text, dropping padding. Out-of-vocabulary ids become the unknown token."""
    id_to_token = complex_literal(["", *vocabulary[PAD_ID + 1 :]], "array<string>")
    tokens = transform(as_column(ids), lambda token_id: get(id_to_token, token_id))
    return array_join(tokens, "", null_replacement=SPECIAL_TOKENS[UNKNOWN_ID])
