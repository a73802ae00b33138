import math
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chainkpi.llm import packing, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    generate_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def tokenizer():
    loaded = queries.load_named_tokenizer("byte_bpe_50k.json")
    loaded.encode_special_tokens = True
    return loaded


def expected_pieces(rows, tokenizer, capacity):
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        ends = range(len(ids), 0, -capacity)[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


def assert_gapless(chunks, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(chunks, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity


def test_swaps_smallest_item_for_pair_when_greedy_fill_leaves_gap():
    lengths = [5, 4, 4, 3, 2, 2]
    assert [
        [lengths[item] for item in bin_items]
        for bin_items in packing.best_two_fit(lengths, 10)
    ] == [
        [5, 3, 2],
        [4, 4, 2],
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=25))
def test_first_bin_uses_best_available_swap(lengths):
    bins = packing.best_two_fit(lengths, 30)
    assert sorted(sum(bins, [])) == list(range(len(lengths)))
    assert all(sum(lengths[item] for item in bin_items) <= 30 for bin_items in bins)
    greedy_bin, remaining = [], []
    for length in sorted(lengths, reverse=True):
        (greedy_bin if sum(greedy_bin) + length <= 30 else remaining).append(length)
    swap_totals = [
        sum(greedy_bin[:-1]) + sum(pair)
        for pair in combinations(remaining, 2)
        if len(greedy_bin) > 1
    ]
    assert sum(lengths[item] for item in bins[0]) == max(
        total for total in [sum(greedy_bin), *swap_totals] if total <= 30
    )


def test_packs_edge_case_rows_losslessly_regardless_of_input_order(spark, tokenizer):
    exactly_two_sequences = "a" + " a" * 30
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, exactly_two_sequences, generate_text(1, 5_000)]),
        (None, "no id"),
        *[(50, "x")] * 1_500,
    ]
    packed_df = packing.pack_documents(
        with_clashing_columns(make_corpus_df(spark, rows), "piece", "shard", "ids"),
        tokenizer,
        16,
        shard_pieces=500,
    )
    chunks = packed_df.collect()
    assert Counter(row[:5] for row in chunks) == Counter(
        expected_pieces(rows, tokenizer, 16)
    )
    assert_gapless(chunks, 16)
    reordered_df = packing.pack_documents(
        make_corpus_df(spark, rows[::-1]), tokenizer, 16, shard_pieces=500
    )
    assert Counter(reordered_df.collect()) == Counter(chunks)
    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in chunks
    )


def test_empty_input(spark, tokenizer):
    assert packing.pack_documents(make_corpus_df(spark, []), tokenizer).collect() == []


def test_query_packs_within_one_percent_of_optimal(spark, data_dir, tokenizer):
    chunks = queries.packed_pieces(spark, data_dir).collect()
    rows = zip(
        *pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
        .to_pydict()
        .values()
    )
    expected = {
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in expected_pieces(rows, tokenizer, 2_048)
    }
    assert sorted(row[:5] for row in chunks) == sorted(expected)
    assert_gapless(chunks, 2_048)
    assert len({row.sequence_id for row in chunks}) <= 1.01 * math.ceil(
        sum(row.length for row in chunks) / 2_048
    )
