"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. Every stage except
the last preserves its input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcube.llm import bpe
from riskcube.llm.frames import (
    bytes_or_empty,
    pack_passthrough,
    text_digest,
    materialize_and_cleanup,
)
from riskcube.llm.minhash import MinHash
from riskcube.llm.mixing import cycled_weights, mix_documents
from riskcube.llm.near_duplicates import drop_near_duplicates
from riskcube.llm.quality import drop_low_quality
from riskcube.llm.queries import SOURCE_WEIGHTS
from riskcube.llm.repeats import remove_repeats
from riskcube.runtime import build_session
from riskcube.sources.tables import read_input

# Sized for 50 four-letter words, so a repeated passage of over 50 words is removed even if its words are short.
MIN_REPEAT_BYTES = 250


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including all null, empty and very short texts."""
    return drop_low_quality(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate documents at 80% five-word shingle similarity, keeping the smallest id in each cluster.

    Texts with no words are never treated as duplicates and are always kept.
    """
    return drop_near_duplicates(docs, MinHash(shingle_words=5, similarity=0.8))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove repeated passages of at least ``MIN_REPEAT_BYTES`` bytes and recompute ``n_chars``.

    No rows are dropped. Text that is null or removed entirely becomes an empty string.
    """
    passthrough_cols = [name for name in docs.columns if name != "text"]
    packed_df = docs.select(
        pack_passthrough(docs, passthrough_cols).alias("others"), "text"
    )
    deduped_df = remove_repeats(packed_df, MIN_REPEAT_BYTES, spacing=48, as_text=True)
    updated_cols = {
        "text": F.col("remaining"),
        "n_chars": F.length("remaining").cast("long"),
    }
    return deduped_df.select(
        *[
            updated_cols.get(name, F.col("others")[name]).alias(name)
            for name in docs.columns
        ]
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample rows, cycling the weights 5, 2, 1 over the sources (including null), for at most three epochs."""
    return mix_documents(docs, cycled_weights(SOURCE_WEIGHTS), max_epochs=3)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return the token ``ids`` for each row of the mix, including duplicates. Null or empty text has no tokens.

    ``lossless`` indicates whether decoding the ids reproduces the original text.
    """
    input_df = docs.select(
        "doc_id",
        "lang",
        "source",
        "text",
        text_digest(bytes_or_empty("text")).alias("digest"),
    )
    encoded_df = bpe.encode(
        input_df, keep=["doc_id", "lang", "source", "digest"], round_trip=True
    )
    new_cols = {
        "n_tokens": F.size("ids").cast("long"),
        "lossless": text_digest(F.col("decoded")) == F.col("digest"),
    }
    return encoded_df.withColumns(new_cols).drop("digest", "decoded")


STAGES = [
    ("quality_rules", filter_quality),
    ("minhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, keeping each result as Parquet on shared storage until the next is written."""

    def run_stages(num_stages: int) -> DataFrame:
        if num_stages == 0:
            return read_input(spark, data_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        return materialize_and_cleanup(
            spark, lambda: stage(spark, run_stages(num_stages - 1), data_dir)
        )

    return run_stages(len(STAGES))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to the token ids of a training mix."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("out", help="a new folder for the table of token ids")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.out)
