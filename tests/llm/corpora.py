"""Test corpora and helpers. All texts are synthetic, including the edge cases and corrupted samples."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = (
    "ba ce di fo gu ha je ki lo mu na pe ri so tu va we yo zu an er in on st".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS\n",
    "it's  they'll\n\n  we'd   'tis 12,5% x² ½",
    "no\u00a0break\u2003em\u3000wide\u0085next\u180e\x1c\x00nul",
    "Ärger Straße İstanbul ΣΊΣΥΦΟΣ привет 你好世界 😀👩\u200d👩\u200d👧 e\u0301",
    "a<|endoftext|>b  <|endoftext|> <|endoftext|><|endoftext|>\n<|endoftext",
    "new\U00011f04letters\U0001e4d0. \U000e0fffunassigned\U0010ffff!",
]

# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = (
    "carried id row node digest key word words rank at draw weight template shape vector block position origin "
    "family start slice spans others bad a.b"
).split()


def generate_text(
    seed: int, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate random pseudo-words with almost no repeated word trigrams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with at most three partitions, padding short rows with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(3)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, DOCUMENT_SCHEMA, rows)


def add_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add a column with the literal 'mine' for each internal column name and each uppercased output name."""
    return df.select(
        "*",
        *[
            F.lit("mine").alias(name)
            for name in (*INTERNAL_COLUMN_NAMES, *map(str.upper, output_columns))
        ],
    )


def assert_conflicting_columns_preserved(result: DataFrame) -> None:
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    actual = result.toArrow().select(INTERNAL_COLUMN_NAMES)
    assert {value for values in actual.to_pydict().values() for value in values} == {
        "mine"
    }


def read_parquet_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()
