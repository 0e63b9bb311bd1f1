import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import explode, expr

from shelfmill.llm import bpe, queries
from shelfmill.llm.perfect_hash import PerfectHash
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import read_table_rows

EDGE_CASE_TEXT_STRATEGY = st.text(
    " \t\n\r\x0b\x1c\x85\u00a0\u3000'srtlvedmSa1²é\u0301茶🎀!<|>", max_size=60
)


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE))


@pytest.fixture(scope="module")
def vocabulary(ranks) -> bpe.Vocabulary:
    return bpe.Vocabulary(ranks)


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@given(
    st.sets(st.binary(max_size=24), min_size=1, max_size=200),
    st.lists(st.binary(max_size=24)),
)
@settings(deadline=None)
def test_hash_is_minimal_and_perfect(keys, lookup_keys):
    table = PerfectHash(list(keys))
    assert sorted(table.find(pa.array(list(keys), pa.large_binary()))) == list(
        range(len(keys))
    )
    assert (table.find(pa.array(lookup_keys, pa.large_binary())) >= 0).tolist() == [
        key in keys for key in lookup_keys
    ]


@given(
    texts=st.lists(
        EDGE_CASE_TEXT_STRATEGY
        | st.text(st.characters(exclude_categories=["Cs", "Cn"])),
        min_size=1,
        max_size=5,
    )
)
@settings(deadline=None, max_examples=200)
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, expected_ids, texts):
    ids = vocabulary.encode([text.encode() for text in texts])
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_merge_cache_eviction_does_not_change_token_ids(
    ranks, expected_ids, monkeypatch
):
    monkeypatch.setattr(bpe, "_REMEMBERED_PIECES", 10)
    small_cache_vocab = bpe.Vocabulary(ranks)
    text = generate_text(random.Random(0), 500)
    assert [small_cache_vocab.encode([text.encode()])[0].as_py() for _ in range(2)] == [
        expected_ids(text)
    ] * 2


def test_chunking_does_not_change_token_ids(vocabulary, expected_ids, monkeypatch):
    monkeypatch.setattr(bpe, "_SLICE_BYTES", 5)
    monkeypatch.setattr(bpe, "_SLICE_PIECES", 3)
    texts = [*filter(None, EDGE_CASE_TEXTS), "", generate_text(random.Random(0), 500)]
    assert vocabulary.encode([text.encode() for text in texts]).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_rejects_vocabulary_missing_single_byte_tokens():
    with pytest.raises(ValueError, match="single byte"):
        bpe.Vocabulary({b"a": 0})


def test_edge_case_and_long_texts_round_trip(spark, expected_ids):
    rng = random.Random(0)
    tokenizer = queries.load_tokenizer(spark)
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        generate_text(rng, 10_000).replace(" ", ""),
        " " * 5000,
        generate_text(rng, 200_000),
    ]
    encoded_df = documents(spark, [(None, text) for text in texts]).select(
        "text", tokenizer.encode("text").alias("ids")
    )
    rows = encoded_df.withColumn("decoded", tokenizer.decode("ids")).collect()
    assert len(rows) == len(texts)
    assert all(
        ids == expected_ids(text or "") and decoded == (text or "").encode()
        for text, ids, decoded in rows
    )

    invalid_ids_df = spark.range(1).select(
        explode(expr("array(NULL, array(1, NULL), array(-1), array(60000))"))
    )
    assert invalid_ids_df.select(tokenizer.decode("col")).collect() == [(None,)] * 4


def test_token_digests_match_reference_on_sample_documents(
    spark, folders, expected_ids
):
    def compute_digests(text: str) -> tuple:
        ids = np.array(expected_ids(text), "<u4")
        return (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = [
        (row["doc_id"], *compute_digests(row["text"]))
        for row in read_table_rows(folders["small"], "documents")
    ]
    assert sorted(queries.token_digests(spark, folders["small"]).collect()) == sorted(
        expected
    )
