"""Write and read binary shards of token ids, pre-shuffled into training order.

Documents are sorted by id, terminated with an EOS token and concatenated into one stream, which is split into
fixed-length sequences. A keyed permutation assigns each sequence a *slot*. Shard ``n`` stores one range of slots as raw
little-endian ids, so a slot's file and byte offset can be computed from its number and reading can resume at any slot.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcube.llm.frames import (
    ceil_div,
    split_batches,
    column,
    compute_columns,
    map_batches,
    lengths_to_offsets,
    materialize,
    text_or_empty,
)
from riskcube.llm.permutation import FeistelPermutation
from riskcube.llm.rank_tokens import encode_texts
from riskcube.llm.vocabularies import rank_encoding, broadcast_vocabulary
from riskcube.sources.scratch import scratch_scope
from riskcube.sources.storage import Folder

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# Each chunk costs one scan of the encoder's word cache.
TEXT_CHUNK_BYTES = 8 * 1024 * 1024


@dataclass(frozen=True)
class ShardLayout:
    """The metadata needed to read a set of shards, stored in their manifest."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    token_bytes: int
    end_id: int
    key: int

    @property
    def n_sequences(self) -> int:
        return ceil_div(self.n_tokens, self.sequence_length)

    @property
    def n_shards(self) -> int:
        return ceil_div(self.n_sequences, self.sequences_per_shard)

    @property
    def stride(self) -> int:
        return self.sequence_length * self.token_bytes

    @property
    def order(self) -> FeistelPermutation:
        """The permutation that maps a sequence's index in the stream to its slot."""
        return FeistelPermutation(self.n_sequences, self.key)

    def locate(self, slot: int) -> tuple[str, int]:
        """Return a slot's file name under ``shards`` and its byte offset in that file."""
        shard, index_in_shard = divmod(slot, self.sequences_per_shard)
        return f"shard-{shard:08d}.bin", index_in_shard * self.stride


def write_shards(
    docs: DataFrame,
    out: Folder,
    ranks: str = DEFAULT_RANKS_FILE,
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    key: int = 0,
    passes: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ShardLayout:
    """Write ``shards``, a ``documents`` table of each text's offset in the stream, and finally a manifest to ``out``.

    ``out`` must be new or incomplete, and on a file system that PyArrow can access from the executors. The shards are
    written in ``passes`` ranges, each of which shuffles only its own tokens. The output depends only on the rows and
    parameters, not on the cluster.

    A null or empty text produces just an EOS token, and the last sequence is padded with EOS tokens. Special token
    strings are encoded as ordinary text. Long texts span sequences. Null ids sort first, equal ids are ordered by text
    hash, and duplicate rows are all written. Empty input produces no shards. Other columns are ignored.
    """
    if min(sequence_length, sequences_per_shard, passes) < 1:
        raise ValueError("Sequence length, shard size and passes must be positive")
    if out.manifest():
        raise FileExistsError(f"Finished shards are never overwritten: {out}")
    vocabulary = broadcast_vocabulary(docs.sparkSession, ranks)
    eos_id = rank_encoding(vocabulary.value).n_vocab
    token_bytes = 2 if eos_id < 1 << 16 else 4

    with scratch_scope(docs.sparkSession), out.writing() as manifest:
        texts = docs.select(
            column(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
        )
        stream, n_tokens = _build_token_stream(texts, vocabulary, token_bytes)
        layout = ShardLayout(
            n_tokens, sequence_length, sequences_per_shard, token_bytes, eos_id, key
        )
        out.write_table("documents", stream.select("doc_id", "start", "n_tokens"))

        shards_dir = out / "shards"
        shards_dir.file_system.mkdirs(shards_dir.hadoop_path)
        uri = (
            shards_dir.file_system.makeQualified(shards_dir.hadoop_path)
            .toUri()
            .toASCIIString()
        )
        shards_per_pass = max(1, ceil_div(layout.n_shards, passes))
        for first_shard in range(0, layout.n_shards, shards_per_pass):
            partition_id = F.expr(
                f"int(slot DIV {sequences_per_shard}) - {first_shard}"
            )
            slots = range(
                first_shard * sequences_per_shard,
                (first_shard + shards_per_pass) * sequences_per_shard,
            )
            fragments = _build_fragments(stream, layout, slots).repartitionById(
                shards_per_pass, partition_id
            )
            ordered = fragments.sortWithinPartitions("slot", "start")
            materialize(
                map_batches(
                    ordered,
                    lambda batches: _write_shard_files(batches, uri, layout),
                    "file string",
                )
            )
        manifest["layout"] = asdict(layout)
    return layout


def read_layout(folder: Folder) -> ShardLayout:
    return ShardLayout(**folder.require_finished("Training shards")["layout"])


def read_sequences(folder: Folder, from_slot: int = 0) -> DataFrame:
    """Read ``(slot, file, byte_offset, tokens)`` from ``from_slot`` on, with raw token bytes. Skips earlier shards."""
    layout = read_layout(folder)
    per_shard = layout.sequences_per_shard
    stride = layout.stride
    first_slots = range(
        from_slot - from_slot % per_shard, layout.n_sequences, per_shard
    )
    paths = [(folder / "shards" / layout.locate(slot)[0]).path for slot in first_slots]
    files = (
        folder.spark.read.format("binaryFile")
        .load(paths)
        .selectExpr("substring_index(path, '/', -1) AS file", "*")
    )
    with_offsets = files.selectExpr(
        "file", "content", f"explode(sequence(0, length(content) - 1, {stride})) AS at"
    )
    return with_offsets.selectExpr(
        f"bigint(regexp_substr(file, '[0-9]+')) * {per_shard} + at DIV {stride} AS slot",
        "file",
        "bigint(at) AS byte_offset",
        f"substring(content, at + 1, {stride}) AS tokens",
    ).filter(F.col("slot") >= from_slot)


def read_sequence_lineage(folder: Folder) -> DataFrame:
    """Return ``(slot, sequence_no, n_tokens, doc_ids)``: each sequence's stream index, unpadded length and documents."""
    layout = read_layout(folder)
    fragments = _split_at_sequence_boundaries(folder.read_table("documents"), layout)
    doc_ids = F.sort_array(F.collect_list(F.struct("start", "doc_id")))["doc_id"]
    sequences = fragments.groupBy("sequence_no").agg(
        F.sum("n_part").alias("n_tokens"), doc_ids.alias("doc_ids")
    )
    return _with_slot(sequences, layout).select(
        "slot", "sequence_no", "n_tokens", "doc_ids"
    )


def _build_token_stream(
    texts: DataFrame, vocabulary: Broadcast[bytes], token_bytes: int
) -> tuple[DataFrame, int]:
    """Return each document's ``tokens``, ``n_tokens`` and ``start`` offset in the stream, plus the total token count."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = rank_encoding(vocabulary.value)
        start = 0
        for chunk in split_batches(batches, TEXT_CHUNK_BYTES):
            encoded = encode_texts(encoding, chunk["text"])
            token_ids = [
                np.append(ids, encoding.n_vocab).astype(f"<u{token_bytes}")
                for ids in encoded
            ]
            offsets = start + lengths_to_offsets(list(map(len, token_ids)))
            new_columns = {
                "start": offsets[:-1],
                "n_tokens": np.diff(offsets),
                "tokens": [ids.tobytes() for ids in token_ids],
            }
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "slice": chunk["slice"], **new_columns}
            )
            start = offsets[-1]

    # Duplicate rows are interchangeable, so salting with the input partition id reduces skew without changing the output.
    keyed = texts.withColumns(
        {"tie": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    ordered = keyed.repartitionByRange("doc_id", "tie", "origin").sortWithinPartitions(
        "doc_id", "tie"
    )
    with_partition_id = ordered.select(
        "doc_id", F.spark_partition_id().alias("slice"), "text"
    )
    schema = f"doc_id {dict(texts.dtypes)['doc_id']}, slice int, start long, n_tokens long, tokens binary"
    tokenized = materialize(map_batches(with_partition_id, tokenize, schema))

    # Safe to collect: one row per partition.
    partition_sizes = dict(sorted(tokenized.groupBy("slice").sum("n_tokens").collect()))
    offsets = lengths_to_offsets(list(partition_sizes.values()))
    partition_offsets = pa.table(
        {"slice": pa.array(list(partition_sizes), pa.int32()), "before": offsets[:-1]}
    )
    with_offsets = tokenized.join(
        F.broadcast(texts.sparkSession.createDataFrame(partition_offsets)), "slice"
    )
    return with_offsets.withColumn("start", F.expr("before + start")), int(offsets[-1])


def _split_at_sequence_boundaries(
    documents: DataFrame, layout: ShardLayout
) -> DataFrame:
    """Explode each document into one row per sequence it overlaps, covering ``n_part`` tokens from offset ``skipped``."""
    length = layout.sequence_length
    sequence_no = F.expr(
        f"explode(sequence(start DIV {length}, (start + n_tokens - 1) DIV {length}))"
    )
    return (
        documents.withColumn("sequence_no", sequence_no)
        .withColumn("skipped", F.expr(f"greatest(0, sequence_no * {length} - start)"))
        .withColumn(
            "n_part",
            F.expr(f"least(n_tokens, (sequence_no + 1) * {length} - start) - skipped"),
        )
    )


def _build_fragments(stream: DataFrame, layout: ShardLayout, slots: range) -> DataFrame:
    """Return ``(start, tokens, slot)`` for the document fragments that fall within ``slots``."""

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = layout.order.forward(batch["sequence_no"].to_numpy())
            with_slot = pa.record_batch(
                {"start": batch["start"], "tokens": batch["tokens"], "slot": slot}
            )
            yield with_slot.filter((slots.start <= slot) & (slot < slots.stop))

    token_bytes = layout.token_bytes
    tokens_sql = f"substring(tokens, int(skipped * {token_bytes} + 1), int(n_part * {token_bytes})) AS tokens"
    fragments = _split_at_sequence_boundaries(stream, layout).selectExpr(
        "sequence_no", "start", tokens_sql
    )
    return map_batches(fragments, assign_slots, "start long, tokens binary, slot long")


def _with_slot(df: DataFrame, layout: ShardLayout) -> DataFrame:
    indexed = df.withColumn("item", F.col("sequence_no"))
    return compute_columns(
        indexed,
        ["item"],
        lambda indices: [layout.order.forward(indices.to_numpy())],
        "slot long",
    )


def _write_shard_files(
    batches: Iterator[pa.RecordBatch], uri: str, layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Write sorted fragments to shard files.

    Each file is written to a temporary path and renamed once complete, so failed or duplicate task attempts are safe.
    """
    file_system, directory = FileSystem.from_uri(uri)
    padding = (
        layout.end_id.to_bytes(layout.token_bytes, "little") * layout.sequence_length
    )
    fragments = (
        row
        for batch in batches
        for row in zip(batch["slot"].to_pylist(), batch["tokens"].to_pylist())
    )
    for file_name, shard_fragments in groupby(
        fragments, lambda fragment: layout.locate(fragment[0])[0]
    ):
        temp_path = f"{directory}/.{file_name}.{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
            for slot, slot_fragments in groupby(shard_fragments, itemgetter(0)):
                if stream.tell() != layout.locate(slot)[1]:
                    raise RuntimeError(f"The slots before {slot} are incomplete")
                tokens = b"".join(map(itemgetter(1), slot_fragments))
                stream.write(tokens + padding[len(tokens) :])
        file_system.move(temp_path, f"{directory}/{file_name}")
        yield pa.record_batch({"file": [file_name]})
