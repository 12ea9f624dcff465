"""Language identification by the nearest of several centroids per language.

A text is a unit vector of TF-IDF weights over its hashed character n-grams. Each language's training vectors are
clustered by spherical k-means, since one language comes in several registers and even scripts. A text takes the
language of the centroid with the highest cosine, and is rejected if it lies further from it than that language's
own texts do.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcube.llm.frames import (
    pack_passthrough,
    split_batches,
    column,
    compute_columns,
    map_batches,
    materialize,
    text_or_empty,
    unpack_passthrough,
)
from riskcube.llm.unicode_tables import class_table, code_points
from riskcube.operators.lookup import lookup_join
from riskcube.sources.scratch import scratch_scope

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 4
NUM_HASH_BUCKETS = 1 << 16
NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
MARK, LETTER = 1, 2

# With four bytes per bucket, this keeps the broadcast model within 256 MB.
MAX_CENTROIDS = 1024
KMEANS_ITERATIONS = 10

# A handful of training texts lie close to centroids made of themselves, which says little about new texts.
MIN_RADIUS = 0.7

Vector = tuple[np.ndarray, np.ndarray]


def gram_counts(text: str) -> Vector | None:
    """The distinct buckets of a text's n-grams and their counts; None without a letter. Non-letters part words."""
    points = code_points(f" {text.lower()} ")
    kinds = class_table(r"\p{M}", r"\p{L}")[points]
    if LETTER not in kinds:
        return None
    in_word = kinds >= MARK
    characters = np.where(in_word, points, ord(" "))[
        np.concatenate([[True], in_word[1:] | in_word[:-1]])
    ]
    hashes = np.zeros(len(characters) + 1, np.uint32)
    buckets = []
    for length in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + characters[length:]) * NGRAM_HASH_MULTIPLIER
        buckets.append(hashes >> 16)
    return np.unique(np.concatenate(buckets), return_counts=True)


def tfidf_vector(text: str, idf: np.ndarray) -> Vector | None:
    """Buckets and their weights: the logarithm of the count times ``idf``, scaled to length one."""
    if not (counted := gram_counts(text)):
        return None
    buckets, counts = counted
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[buckets]
    return buckets, weights / np.linalg.norm(weights)


@dataclass(frozen=True)
class LanguageModel:
    """``centroids`` has a column per centroid; ``languages`` and ``radii`` (cosine distances) have an entry each."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: list[float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        centroids_per_language: int = 4,
        texts_per_language: int = 2000,
        accepted_share: float = 0.995,
        seed: int = 0,
        text_col: str = "text",
        lang_col: str = "lang",
    ) -> LanguageModel:
        """Learn from the rows that have a language and a letter. With no such row, every text is undetermined.

        Document frequencies count all those rows. Centroids and radii are fitted on a seeded sample of about
        ``texts_per_language`` distinct whole texts of each language, or all if it has fewer; a radius takes in
        ``accepted_share`` of them. The model does not depend on the order of the rows or on the cluster.
        """
        rows = docs.select(
            column(lang_col).cast("string").alias("lang"),
            text_or_empty(text_col).alias("text"),
        )
        labelled = rows.filter(F.col("lang").isNotNull()).withColumn(
            "draw", F.xxhash64(F.lit(seed), "text")
        )
        idf = _inverse_document_frequencies(labelled)

        def cluster(sample: pa.Table) -> pa.Table:
            vectors = [
                tfidf_vector(text.as_py(), idf)
                for text in sample.sort_by("draw")["text"]
            ]
            centroids, distances = _spherical_kmeans(
                [vector for vector in vectors if vector], centroids_per_language
            )
            radius = max(
                MIN_RADIUS, float(np.quantile(distances or [0], accepted_share))
            )
            return pa.table(
                {
                    "lang": pa.repeat(sample["lang"][0], len(centroids)),
                    "radius": pa.repeat(radius, len(centroids)),
                    "centroid": pa.array(centroids, pa.list_(pa.float32())),
                }
            )

        with scratch_scope(docs.sparkSession):
            sizes = materialize(
                labelled.groupBy("lang").agg(F.count_distinct("draw").alias("texts"))
            )
            if sizes.count() * centroids_per_language > MAX_CENTROIDS:
                raise ValueError(
                    f"More than {MAX_CENTROIDS} centroids: use fewer per language, or fewer languages"
                )
            drawn = lookup_join(labelled, sizes, ["lang"]).filter(
                F.pmod("draw", "texts") < texts_per_language
            )
            by_language = drawn.dropDuplicates(["lang", "draw"]).groupBy("lang")
            fitted = by_language.applyInArrow(
                cluster, "lang string, radius double, centroid array<float>"
            ).toArrow()
        fitted = fitted.sort_by("lang")
        centroids = (
            fitted["centroid"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, NUM_HASH_BUCKETS)
        )
        return cls(
            idf,
            np.ascontiguousarray(centroids.T),
            fitted["lang"].to_pylist(),
            fitted["radius"].to_pylist(),
        )

    def classify(self, text: str) -> tuple[str, float, bool]:
        """The nearest language, its cosine, and whether the text is rejected. Ties go to the first language by name."""
        vector = tfidf_vector(text, self.idf)
        if not vector or not self.languages:
            return UNDETERMINED, 0.0, True
        nearest, cosine = _nearest_centroid(vector, self.centroids)
        return (
            self.languages[nearest],
            min(cosine, 1.0),
            1 - cosine > self.radii[nearest],
        )

    def predict(
        self, docs: DataFrame, text_col: str = "text", keep: Sequence[str] | None = None
    ) -> DataFrame:
        """Add ``lang_pred``, ``score`` (the cosine) and ``rejected``, from the whole text alone and without a shuffle.

        A rejected text still names its nearest language. A null text, or one without a letter, is ``und`` with score 0
        and rejected. Repeated rows get equal results, and an empty table gives an empty one.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)
        predicted = compute_columns(
            docs.select(
                pack_passthrough(docs, keep), text_or_empty(text_col).alias("text")
            ),
            ["text"],
            lambda texts: zip(*map(model.value.classify, texts.to_pylist())),
            "lang_pred string, score double, rejected boolean",
        )
        return unpack_passthrough(predicted, "lang_pred", "score", "rejected")


def _inverse_document_frequencies(rows: DataFrame) -> np.ndarray:
    """Smoothed, per bucket. Each task sends one array of counts, whose last entry is its number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = np.zeros(NUM_HASH_BUCKETS + 1, np.int64)
        for chunk in split_batches(batches):
            for buckets, _ in filter(None, map(gram_counts, chunk["text"].to_pylist())):
                texts[buckets] += 1
                texts[-1] += 1
        yield pa.record_batch({"texts": [texts]})

    partial = map_batches(rows.select("text"), count, "texts array<long>").select(
        F.posexplode("texts")
    )
    buckets, totals = partial.groupBy("pos").sum("col").toArrow().columns
    texts = np.bincount(buckets.to_numpy(), totals.to_numpy(), NUM_HASH_BUCKETS + 1)
    return (1 + np.log((1 + texts[-1]) / (1 + texts[:-1]))).astype(np.float32)


def _nearest_centroid(vector: Vector, centroids: np.ndarray) -> tuple[int, float]:
    buckets, weights = vector
    cosines = weights @ centroids.take(buckets, axis=0)
    return int(cosines.argmax()), float(cosines.max())


def _spherical_kmeans(
    vectors: list[Vector], k: int
) -> tuple[list[np.ndarray], list[float]]:
    """Up to ``k`` unit centroids, starting from the vectors dealt out in turn, and each vector's distance."""
    clusters, cosines, centroids = (
        [i % k for i in range(len(vectors))],
        [],
        np.zeros((NUM_HASH_BUCKETS, 0)),
    )
    for _ in range(KMEANS_ITERATIONS if vectors else 0):
        sums = np.zeros((NUM_HASH_BUCKETS, k), np.float32)
        for (buckets, weights), cluster in zip(vectors, clusters):
            sums[buckets, cluster] += weights
        lengths = np.linalg.norm(sums, axis=0)
        centroids = np.ascontiguousarray(sums[:, lengths > 0] / lengths[lengths > 0])
        clusters, cosines = zip(
            *[_nearest_centroid(vector, centroids) for vector in vectors]
        )
    return list(centroids.T), [1 - cosine for cosine in cosines]
