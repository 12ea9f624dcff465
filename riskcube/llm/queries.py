"""Queries that run each operator on a full standard table in a data directory, with equivalent SQL where possible.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcube.llm import bpe
from riskcube.llm.frames import materialize, text_or_empty
from riskcube.llm.html_text import extract_main_text
from riskcube.llm.language import LanguageModel
from riskcube.llm.minhash import MinHash
from riskcube.llm.mixing import cycled_weights, plan_mix
from riskcube.llm.near_duplicates import cluster_near_duplicates
from riskcube.llm.quality import evaluate_quality
from riskcube.llm.repeats import remove_repeats
from riskcube.llm.top_k import top_k
from riskcube.llm.training_shards import (
    read_sequences,
    read_sequence_lineage,
    write_shards,
)
from riskcube.llm.url_filter import Rule, classify_urls, extract_path
from riskcube.operators.lookup import lookup_join
from riskcube.sources.scratch import create_scratch_folder
from riskcube.sources.tables import read_input

SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    docs = read_input(spark, data_dir, "documents")
    return cluster_near_duplicates(
        docs, MinHash(shingle_words=3, similarity=0.85), keep=["doc_id"]
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    The last number in the URL path is treated as the page's document id. A page is labelled bad if that document is
    labelled low quality or toxic.
    """
    labels = read_input(spark, data_dir, "labels")
    doc_flags = materialize(
        labels.groupBy("doc_id").agg(F.expr("any(quality = 0 OR toxic = 1) AS bad"))
    )
    doc_id = F.regexp_extract(
        extract_path(text_or_empty("url")), "(?<![0-9])([0-9]++)[^0-9]*+$", 1
    ).try_cast("long")
    pages = read_input(spark, data_dir, "pages").select(
        "page_id", "url", doc_id.alias("doc_id")
    )
    return classify_urls(
        lookup_join(pages, doc_flags, ["doc_id"]),
        URL_RULES,
        bad_col="bad",
        keep=["page_id"],
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word contribution to a mix with round-robin weights 5, 2, 1 and at most three epochs."""
    plan = plan_mix(
        read_input(spark, data_dir, "documents"),
        cycled_weights(SOURCE_WEIGHTS),
        3,
        keep=["doc_id"],
    )
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * repeats AS taken", "repeats"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(
        read_input(spark, data_dir, "pages"), keep=["page_id", "url"]
    )


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled shards of 2048-token sequences, then read back each slot with its lineage."""
    output_dir = create_scratch_folder(spark)
    write_shards(read_input(spark, data_dir, "documents"), output_dir)
    sequences = (
        read_sequences(output_dir)
        .withColumn("tokens_sha256", F.sha2("tokens", 256))
        .drop("tokens")
    )
    return sequences.join(read_sequence_lineage(output_dir), "slot")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product of every 100th vector, with values quantised to 1/1024."""
    quantize_expr = "transform(embedding, x -> if(abs(double(x)) < double('inf'), floor(1024 * double(x)), NULL))"
    vectors = read_input(spark, data_dir, "embeddings").selectExpr(
        "bigint(vec_id)", f"{quantize_expr} AS embedding"
    )
    return top_k(vectors.filter("vec_id % 100 = 0"), vectors, 10).withColumnRenamed(
        "match_id", "vec_id"
    )


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS steps
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.steps, c.steps)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
"""


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    return bpe.encode(
        read_input(spark, data_dir, "documents"), keep=["doc_id"], round_trip=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(btrim(to_json(ids), '[]'), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes and return each document's removal stats and remaining text.

    The digest covers the remaining bytes. ``text`` decodes them as UTF-8, with U+FFFD where a removal splits a
    character. ``n_repeated_words`` counts the input words in repeated passages of more than 50 words, including
    passages too short to be removed.
    """
    return remove_repeats(
        read_input(spark, data_dir, "documents"), 400, keep=["doc_id"], report_words=51
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(remaining) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(remaining, 256) AS kept_sha256",
        "make_valid_utf8(string(remaining)) AS text",
        "aggregate(repeated_words, 0L, (words, run) -> words + run.end - run.start) AS n_repeated_words",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, tokeniser fertility metrics and whether it passes the quality rules."""
    return evaluate_quality(read_input(spark, data_dir, "documents"), keep=["doc_id"])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with 25% of the documents held out from training."""
    held_out = F.expr("crc32(string(doc_id)) % 4 <=> 2")
    docs = read_input(spark, data_dir, "documents").withColumn("held_out", held_out)
    return LanguageModel.fit(docs.filter("NOT held_out")).predict(
        docs, keep=["doc_id", "held_out"]
    )
