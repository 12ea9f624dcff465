"""Prepare text for training language models. Each command reads one Parquet table and writes a new result."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskcube.llm import bpe
from riskcube.llm.html_text import extract_main_text
from riskcube.llm.language import LanguageModel
from riskcube.llm.minhash import MinHash
from riskcube.llm.mixing import mix_documents, named_weights
from riskcube.llm.near_duplicates import drop_near_duplicates
from riskcube.llm.quality import evaluate_quality
from riskcube.llm.repeats import remove_repeats
from riskcube.llm.top_k import top_k
from riskcube.llm.training_shards import DEFAULT_RANKS_FILE, write_shards
from riskcube.llm.url_filter import Rule, classify_urls
from riskcube.runtime import build_session
from riskcube.sources.storage import Folder


def urls(
    rows: DataFrame, out: Folder, rules: str = "[]", bad_col: str = ""
) -> DataFrame:
    """Classify each URL as allowed or blocked. Rules are JSON, such as [["block", "example.com", "/ads/"]]."""
    return classify_urls(
        rows, [Rule(*rule) for rule in json.loads(rules)], bad_col=bad_col
    )


def extract(rows: DataFrame, out: Folder) -> DataFrame:
    """Replace each page's HTML with its extracted main text."""
    return extract_main_text(rows)


def language(rows: DataFrame, out: Folder, texts_per_language: int = 2000) -> DataFrame:
    """Predict the language of each document with a model trained on the rows that have a lang label."""
    return LanguageModel.fit(rows, texts_per_language=texts_per_language).predict(rows)


def quality(rows: DataFrame, out: Folder, lang_col: str = "lang") -> DataFrame:
    """Compute quality metrics for each document and flag whether to keep it."""
    return evaluate_quality(rows, lang_col=lang_col)


def near_dedup(
    rows: DataFrame, out: Folder, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return drop_near_duplicates(rows, MinHash(shingle_words, similarity))


def cut_repeats(rows: DataFrame, out: Folder, min_length: int = 400) -> DataFrame:
    """Remove repeated passages of at least --min-length bytes from the documents."""
    return remove_repeats(rows, min_length, as_text=True).withColumnRenamed(
        "remaining", "text"
    )


def mix_sources(
    rows: DataFrame,
    out: Folder,
    weights: str = "{}",
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Resample documents by source weight. Weights are JSON, such as {"books": 5}; unlisted sources default to 1."""
    return mix_documents(
        rows,
        named_weights(json.loads(weights), others=1),
        max_epochs=max_epochs,
        seed=seed,
    )


def encode(
    rows: DataFrame, out: Folder, tokenizer: str = bpe.DEFAULT_TOKENIZER
) -> DataFrame:
    """Tokenize each document and add a column of token ids."""
    return bpe.encode(rows, tokenizer)


def decode(
    rows: DataFrame, out: Folder, tokenizer: str = bpe.DEFAULT_TOKENIZER
) -> DataFrame:
    """Decode each list of token ids and add a column with the resulting text."""
    return bpe.decode(rows, tokenizer)


def shards(
    rows: DataFrame,
    out: Folder,
    ranks: str = DEFAULT_RANKS_FILE,
    sequence_length: int = 2048,
    key: int = 0,
) -> None:
    """Write the documents as shuffled binary shards of token ids."""
    write_shards(rows, out, ranks, sequence_length, key=key)


def search(rows: DataFrame, out: Folder, queries: str = "", k: int = 10) -> DataFrame:
    """Find the top-k embeddings by inner product for each query. The query table defaults to the input table."""
    return top_k(Folder(out.spark, queries).as_parquet() if queries else rows, rows, k)


COMMANDS = (
    urls,
    extract,
    language,
    quality,
    near_dedup,
    cut_repeats,
    mix_sources,
    encode,
    decode,
    shards,
    search,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of the ``COMMANDS``, exposing its parameters with defaults as command-line options."""
    parser = argparse.ArgumentParser(prog="python -m riskcube.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in COMMANDS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("table", help="the Parquet table to read")
        subparser.add_argument("out", help="a new folder for the result")
        for param in list(inspect.signature(job).parameters.values())[2:]:
            flag = f"--{param.name.replace('_', '-')}"
            default = param.default
            subparser.add_argument(
                flag, type=type(default), default=default, help="default: %(default)r"
            )
    options = vars(parser.parse_args(argv))
    spark = build_session()
    job = options.pop("job")
    table = Folder(spark, options.pop("table"))
    out = Folder(spark, options.pop("out"))
    result_df = job(table.as_parquet(), out, **options)
    if result_df is not None:
        result_df.write.parquet(out.path)


if __name__ == "__main__":
    main()
