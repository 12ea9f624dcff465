"""Load public tokenizer files. They are read on the driver and broadcast, so executors need no local copy."""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from pathlib import Path

import sentencepiece
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

MAX_FILE_BYTES = 64 * 1024 * 1024

# Pre-tokenization pattern that byte-level BPE uses to split text before applying merges.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file. Relative paths are resolved against the ``TOKENIZER_DIR`` environment variable."""
    file_path = Path(os.environ.get("TOKENIZER_DIR", ""), path)
    if file_path.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"Too large for a vocabulary: {file_path}")
    return file_path.read_bytes()


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast[bytes]:
    return spark.sparkContext.broadcast(read_vocabulary(path))


@lru_cache(maxsize=2)
def rank_encoding(file: bytes) -> tiktoken.Encoding:
    """Build an encoding from the contents of a ``.tiktoken`` BPE ranks file."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, file.splitlines())
    }
    return tiktoken.Encoding(
        "ranks",
        pat_str=BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


@lru_cache(maxsize=2)
def piece_model(file: bytes) -> sentencepiece.SentencePieceProcessor:
    """Build a processor from the contents of a SentencePiece ``.model`` file."""
    return sentencepiece.SentencePieceProcessor(model_proto=file)


@lru_cache(maxsize=2)
def json_tokenizer(file: bytes) -> Tokenizer:
    """Build a tokenizer from the contents of a ``.json`` file, with truncation and padding disabled.

    It is single-threaded by default because it runs inside a Spark task.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
