import hashlib
import json
import random

import pytest
from tokenizers import Tokenizer

from riskcube.llm import bpe
from riskcube.llm.queries import token_digests
from riskcube.llm.vocabularies import read_vocabulary
from riskcube.runtime import session_settings
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    read_parquet_rows,
    table,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_buffer(read_vocabulary("byte_bpe_50k.json"))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_encode_and_decode_match_reference_tokenizer(spark, sample_data, library):
    expected = []
    for row in read_parquet_rows(sample_data, "documents"):
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append(
            (row["doc_id"], len(ids), sha256(",".join(map(str, ids))), sha256(decoded))
        )
    assert_rows_equal(token_digests(spark, sample_data), expected)


@pytest.mark.parametrize("common_word_bytes", [0, 2000])
def test_edge_case_texts_round_trip(
    spark, library, large_table_plans, common_word_bytes
):
    rng = random.Random(0)
    fragments = [
        *" \n\t'sdtlv1.|<é語",
        "  ",
        "\u00a0",
        "\x1f",
        "\u0301",
        "\U00011f04",
        "\U0001fae8",
        "'re",
        "<|endoftext|>",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        generate_text(1, 50_000),
        "x" * 100_000,
        " " * 50_000 + "end",
    ]
    rows = [
        *enumerate(texts),
        (None, generate_text(2, 20)),
        *[(1, generate_text(3, 20))] * 200,
    ]

    encoded = bpe.encode(
        add_conflicting_columns(documents(spark, rows), "ids", "decoded"),
        common_word_bytes=common_word_bytes,
    )
    actual = bpe.decode(encoded)
    expected = [
        (i, library.encode(text or "", add_special_tokens=False).ids, text or "")
        for i, text in rows
    ]
    assert_rows_equal(actual.select("doc_id", "ids", "decoded"), expected)
    assert_conflicting_columns_preserved(actual)


def test_word_table_has_one_row_per_distinct_word(spark):
    words = bpe.build_word_table(
        documents(spark, [(1, "the cat, the cat"), (2, "the the")])
    )
    assert_rows_equal(
        words,
        [("the", 2, [1169]), (" cat", 2, [3797]), (",", 1, [11]), (" the", 2, [262])],
    )


def test_decode_matches_reference_tokenizer_on_arbitrary_ids(spark, library):
    rng = random.Random(0)
    id_sequences = [
        [rng.randrange(rng.choice([256, 50_300])) for _ in range(rng.randrange(40))]
        for _ in range(300)
    ]
    rows = [
        (ids, library.decode(ids, skip_special_tokens=False)) for ids in id_sequences
    ]
    rows += [(None, ""), ([None, 64, -1], "a")]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_rows_equal(bpe.decode(table(spark, "ids array<int>", rows)), rows)


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(bpe.decode(bpe.encode(documents(spark, []))), [])


def test_rejects_unsupported_tokenizers(spark, tmp_path):
    with pytest.raises(ValueError, match="Only byte-level"):
        bpe.build_word_table(documents(spark, []), "word_bpe_49k.json")
    spec = json.loads(read_vocabulary("byte_bpe_50k.json"))
    spec["added_tokens"][0]["content"] = "<end of text>"
    (tmp_path / "spaced.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="across words"):
        bpe.build_word_table(documents(spark, []), str(tmp_path / "spaced.json"))
