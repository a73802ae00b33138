import base64
import hashlib
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

from chainkpi.llm import bpe, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    make_df,
    generate_text,
    with_clashing_columns,
)

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def load_tiktoken_encoding(path) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        "own", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer(tokenizer_dir):
    return bpe.load_tokenizer(tokenizer_dir / "byte_bpe_50k.tiktoken")


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_on_fuzzed_texts(
    spark, tokenizer_dir, monkeypatch, name
):
    monkeypatch.setattr(bpe, "_REMEMBERED_WORDS", 500)
    rng = random.Random(1)
    alphabet = [
        *"    \n\t\r\x0b\x1c\x85\xa0 ᠎  　''stlvermdS19²é«語🙂.,-@[`{",
        "the",
        "'ll",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(4_000)]
    encoder = bpe.Encoder(spark, bpe.load_tokenizer(tokenizer_dir / name))
    reference_encoding = load_tiktoken_encoding(tokenizer_dir / name)
    for start in range(0, len(texts), 100):
        ids, offsets = encoder.ids(pa.array(texts).slice(start, 100))
        actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
        assert actual == list(
            map(reference_encoding.encode_ordinary, texts[start : start + 100])
        )


def test_edge_case_rows_round_trip_and_match_huggingface_offsets(
    spark, tokenizer, tokenizer_dir
):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (50, "twice"), (50, "twice")]
    encoded = bpe.encode(
        with_clashing_columns(make_corpus_df(spark, rows), "ids", "offsets"), tokenizer
    )
    results = bpe.decode(encoded, tokenizer).collect()
    hf_tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    hf_tokenizer.encode_special_tokens = True
    assert [(row.doc_id, row.text) for row in results] == rows
    for row in results:
        expected = hf_tokenizer.encode(row.text or "", add_special_tokens=False)
        assert row.ids == expected.ids
        assert list(map(tuple, row.offsets)) == tokenizer.encode(row.text or "").offsets
        assert (
            row.decoded_text == (row.text or "") and row.fields == row["a.b"] == "mine"
        )


def test_text_longer_than_one_slice_round_trips(spark, tokenizer):
    encoded = bpe.encode(
        make_corpus_df(spark, [(1, "a"), (2, generate_text(1, 300_000)), (3, "b")]),
        tokenizer,
        False,
        packed=True,
    )
    assert bpe.decode(encoded, tokenizer).filter("decoded_text = text").count() == 3


def test_decode_handles_partial_characters_and_unknown_ids(spark, tokenizer):
    ids = tokenizer.encode("語").ids
    assert len(ids) > 1
    ids_df = make_df(
        spark,
        zip([ids, ids[:1], [], None, [5, None], [10**6], [-1]]),
        ids=pa.list_(pa.int32()),
    )
    decoded = bpe.decode(ids_df, tokenizer).collect()
    assert [row.decoded_text for row in decoded] == [
        "語",
        "�",
        "",
        None,
        None,
        None,
        None,
    ]
    assert "語".encode().startswith(decoded[1].decoded_bytes)


def test_empty_input(spark, tokenizer):
    assert (
        bpe.decode(
            bpe.encode(make_corpus_df(spark, []), tokenizer), tokenizer
        ).collect()
        == []
    )


def test_rejects_lossy_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="lossless"):
        bpe.load_tokenizer(tokenizer_dir / "word_bpe_49k.json")


def test_query_matches_tiktoken(spark, small_data_dir, tokenizer_dir):
    encoding = load_tiktoken_encoding(tokenizer_dir / "byte_bpe_50k.tiktoken")
    expected = set()
    for row in pq.read_table(f"{small_data_dir}/documents.parquet").to_pylist():
        ids = np.array(encoding.encode_ordinary(row["text"]), "<u4")
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (ids, row["text"].encode())
        )
        expected.add((row["doc_id"], len(ids), *digests))
    assert (
        set(map(tuple, queries.token_round_trip(spark, small_data_dir).collect()))
        == expected
    )
