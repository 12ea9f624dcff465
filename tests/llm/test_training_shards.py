import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskcube.llm.permutation import FeistelPermutation
from riskcube.llm.queries import training_sequences
from riskcube.llm.rank_tokens import CachedWordEncoder, encode_texts
from riskcube.llm.training_shards import (
    read_layout,
    read_sequences,
    read_sequence_lineage,
    write_shards,
)
from riskcube.llm.vocabularies import rank_encoding, read_vocabulary
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_parquet_rows,
    add_conflicting_columns,
)

END = 50256


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_buffer(read_vocabulary("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer


def read_shard_files(folder):
    return {
        path.name: path.read_bytes()
        for path in sorted(Path(folder.path, "shards").iterdir())
    }


@settings(deadline=None)
@given(st.integers(0, 3000), st.integers())
def test_permutation_is_bijective(size, key):
    permutation = FeistelPermutation(size, key)
    indices = np.arange(size)
    assert np.array_equal(np.sort(permutation.forward(indices)), indices)
    assert np.array_equal(permutation.inverse(permutation.forward(indices)), indices)


def test_permutation_decorrelates_adjacent_indices_and_depends_on_key():
    indices = np.arange(50_000)
    permuted_a, permuted_b = (
        FeistelPermutation(len(indices), key).forward(indices) for key in (1, 2)
    )
    assert (
        max(
            abs(np.corrcoef(permuted_a, other)[0, 1])
            for other in (indices, permuted_b, np.roll(permuted_a, 1))
        )
        < 0.02
    )
    large_permutation = FeistelPermutation(10**13, 1)
    assert (
        np.array_equal(
            large_permutation.inverse(large_permutation.forward(indices)), indices
        )
        and large_permutation.forward(indices).max() > 9 * 10**12
    )
    with pytest.raises(ValueError, match="range"):
        large_permutation.forward([-1])


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(" \n\t\u00a0\u3000'stab1.é語", max_size=25)))
def test_encoding_by_distinct_words_matches_full_text_encoding(texts):
    encoding = rank_encoding(read_vocabulary("byte_bpe_multi_50k.tiktoken"))
    encoded = encode_texts(encoding, pa.array(["", *texts]))
    assert [token_ids.tolist() for token_ids in encoded] == [
        [],
        *map(encoding.encode_ordinary, texts),
    ]


@pytest.mark.parametrize("max_bytes", [100, 5000, 10**6])
def test_word_cache_respects_size_limit_and_preserves_token_ids(max_bytes):
    encoding = rank_encoding(read_vocabulary("byte_bpe_50k.tiktoken"))
    encoder = CachedWordEncoder(encoding, max_bytes)
    for seed in (0, 1, 0, 2, 3, 4, 5):
        words = sorted(
            {
                "'re",
                " \u2028",
                " \x85",
                ".\n\nIt",
                *[f" {word}" for word in generate_text(seed, 100).split()],
            }
        )
        token_ids = encoder.encode(pa.array(words, pa.large_string()))
        assert token_ids.to_pylist() == list(map(encoding.encode_ordinary, words))
        assert sum(part.nbytes for part in encoder.remembered) <= max_bytes


def test_sample_slots_match_reference_token_sequences(spark, small_data, library):
    rows = sorted(
        (row["doc_id"], row["text"] or "")
        for row in read_parquet_rows(small_data, "documents")
    )
    stream = [
        (token, doc_id)
        for doc_id, text in rows
        for token in [*library.encode(text).ids, END]
    ]
    sequences = [stream[start : start + 2048] for start in range(0, len(stream), 2048)]
    expected = []
    for sequence_index, slot in enumerate(
        FeistelPermutation(len(sequences), 0).forward(range(len(sequences))).tolist()
    ):
        token_ids, doc_ids = zip(*sequences[sequence_index])
        digest = hashlib.sha256(
            np.array([*token_ids, *[END] * (2048 - len(token_ids))], "<u2").tobytes()
        ).hexdigest()
        expected.append(
            (
                slot,
                "shard-00000000.bin",
                slot * 4096,
                digest,
                sequence_index,
                len(token_ids),
                sorted(set(doc_ids)),
            )
        )
    assert_rows_equal(training_sequences(spark, small_data), expected)


def test_edge_case_rows_round_trip_regardless_of_partitioning(
    spark, out, library, large_table_plans
):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 50_000), " " * 1_100_000 + "end"]
    rows = [(None, "no id"), *enumerate(texts), *[(99, "same row")] * 500]
    docs_df = add_conflicting_columns(documents(spark, rows), "tokens")
    options = {"sequence_length": 1000, "sequences_per_shard": 200}
    layout = write_shards(docs_df, out / "one", key=5, **options)
    write_shards(docs_df.repartition(7), out / "other", key=5, passes=1, **options)
    files = read_shard_files(out / "one")
    assert (
        files == read_shard_files(out / "other") and read_layout(out / "one") == layout
    )
    assert len(files) == 7 and set(map(len, list(files.values())[:-1])) == {
        200 * 1000 * 2
    }

    slots = np.frombuffer(b"".join(files.values()), "<u2").reshape(-1, 1000)
    stream = slots[layout.order.forward(np.arange(len(slots)))].ravel().tolist()
    decoded = library.decode(stream[: layout.n_tokens], skip_special_tokens=False)
    assert decoded == "".join(f"{text or ''}<|endoftext|>" for _, text in rows)
    assert stream[: layout.n_tokens].count(END) == len(rows) and set(
        stream[layout.n_tokens :]
    ) == {END}

    expected_after_resume = [
        (slot, *layout.locate(slot), slots[slot].tobytes())
        for slot in range(1111, len(slots))
    ]
    assert_rows_equal(
        read_sequences(out / "one", from_slot=1111), expected_after_resume
    )
    with pytest.raises(FileExistsError):
        write_shards(docs_df, out / "one")


def test_empty_input_writes_no_shards(spark, out):
    assert write_shards(documents(spark, []), out).n_shards == 0
    assert_rows_equal(read_sequences(out), [])
    assert_rows_equal(read_sequence_lineage(out), [])
