"""Read and write vocabulary files: one token per line, with ids after the special tokens."""

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    shiftright,
)

from bindloom.functions.scalars import complex_literal
from bindloom.functions.tokens import SPECIAL_TOKENS
from bindloom.operators.ordering import Ordered
from bindloom.sources.datasets import read_table, create_literal_df
from bindloom.sources.scratch import materialize
from bindloom.sources.storage import Location, staged

_TRIM_PATTERN = r"(?U)\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"
# Escape sequence for a newline inside a bracket token. Unambiguous because ']' always ends a token.
_LINE_BREAK_ESCAPE = "]\\n"


class Vocabulary:
    """A token-to-id mapping that assigns sequential ids to lines.

    Empty and duplicate lines also get an id, and a duplicate token maps to its last id.

    A vocabulary of up to ``inline_limit`` lines is inlined into the query plan as a literal. A
    larger one, which malformed molecule strings can produce, is joined as a table. In both cases,
    ``head`` holds the tokens with the lowest ids.
    """

    def __init__(self, lines_df: DataFrame, inline_limit: int = 1024):
        self.lines = lines_df.select(
            regexp_replace("line_text", _TRIM_PATTERN, "").alias("token"), "line_no"
        )
        head_rows = self.lines.orderBy("line_no").limit(inline_limit + 1).collect()
        self.is_inline = len(head_rows) <= inline_limit
        self.head = (*SPECIAL_TOKENS, *[row.token for row in head_rows])

    @classmethod
    def from_table(cls, spark: SparkSession, data_dir: str) -> "Vocabulary":
        """Load the vocabulary from the ``vocab_lines`` table in ``data_dir``."""
        return cls(read_table(spark, data_dir, "vocab_lines"))

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Load the vocabulary from a text file."""
        # Generated row ids are consecutive within each file split.
        split_start = col("_metadata.file_block_start")
        row_id = monotonically_increasing_id()
        text = replace("value", lit(_LINE_BREAK_ESCAPE), lit("\n"))
        raw_df = spark.read.text(path, lineSep="\n").select(split_start, row_id, text)
        lines_df = materialize(raw_df.toDF("split", "place", "line_text"))
        splits = sorted(
            lines_df.groupBy("split").agg(F.min("place"), F.count("*")).collect()
        )
        first_lines = accumulate((count for _, _, count in splits), initial=1)
        offsets = {
            start: line - min_id
            for (start, min_id, _), line in zip(splits, first_lines)
        }
        offset = complex_literal(offsets, "map<string,bigint>")[
            col("split").cast("string")
        ]
        return cls(lines_df.withColumn("line_no", col("place") + offset))

    @property
    def tokens(self) -> tuple[str, ...]:
        """All tokens in id order. Only available for an inlined vocabulary."""
        if not self.is_inline:
            raise ValueError(
                f"a vocabulary of {len(self.head)} ids or more is too large here"
            )
        return self.head

    def ids(self) -> DataFrame:
        """Return one row (token, token_id) per distinct token."""
        return self.entries().groupBy("token").agg(F.max("token_id").alias("token_id"))

    def entries(self) -> DataFrame:
        """Return one row (token_id, token) per id."""
        inline_tokens = self.head if self.is_inline else SPECIAL_TOKENS
        entries_df = create_literal_df(
            self.lines.sparkSession,
            enumerate(inline_tokens),
            "token_id bigint, token string",
        )
        if not self.is_inline:
            ordering = Ordered.of(
                self.lines, [], shiftright("line_no", 20), col("line_no")
            )
            numbered_df = ordering.numbered("place")
            entries_df = entries_df.union(
                numbered_df.select(col("place") + len(inline_tokens) - 1, "token")
            )
        return entries_df.withColumn("token_id", col("token_id").cast("int"))


def write_vocabulary(tokens_df: DataFrame, path: str) -> None:
    """Write the distinct values of ``token`` to a single text file, sorted by code point."""
    spark = tokens_df.sparkSession
    sorted_df = (
        tokens_df.select("token")
        .distinct()
        .repartition(1)
        .sortWithinPartitions("token")
    )
    with staged(spark, path) as staging:
        parts_dir = f"{staging}-parts"
        sorted_df.select(
            replace("token", lit("\n"), lit(_LINE_BREAK_ESCAPE))
        ).write.text(parts_dir)
        (part,) = (
            name
            for name in Location(spark, parts_dir).names()
            if name.startswith("part-")
        )
        Location(spark, f"{parts_dir}/{part}").rename(staging)
