import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chainkpi.llm import minhash, queries
from chainkpi.llm.components import label_components
from chainkpi.session import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    edited,
    make_df,
    reference_connected_components,
    generate_text,
    with_clashing_columns,
)


def reference_duplicate_clusters(rows, shingle_size):
    ids, shingle_sets = [], []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        ids.append(doc_id)
        shingle_sets.append(
            {b" ".join(words[start : start + shingle_size]) for start in starts}
        )
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if 5 * len(a & b) >= 4 * len(a | b) > 0
    ]
    component_ids = reference_connected_components(range(len(ids)), edges)
    return Counter(
        (ids[i], len(shingle_sets[i]), ids[root], ids[root] == ids[i])
        for i, root in component_ids.items()
    )


@pytest.mark.parametrize(
    ("width", "most_changes", "block_size"), [(2, 12, 1), (2, 12, 6), (5, 5, 250)]
)
def test_clusters_near_threshold_match_brute_force(
    spark, width, most_changes, block_size
):
    rng, texts = random.Random(width), []
    for cluster_seed in range(3):
        variants = [generate_text(cluster_seed, 100)]
        for seed in range(70):
            variants.append(
                edited(rng.choice(variants[:12]), rng.randrange(most_changes), seed)
            )
        texts += variants
    texts += [
        f"{generate_text(0, 60)} {generate_text(seed, rng.randrange(1, 40))}"
        for seed in range(10, 70)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(1, 12))) for _ in range(60)]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result_df = minhash.near_duplicates(
        make_corpus_df(spark, rows), minhash.MinHashConfig(width), block_size
    )
    assert Counter(map(tuple, result_df.collect())) == reference_duplicate_clusters(
        rows, width
    )


def test_edge_case_rows_and_similarity_equal_to_threshold(spark):
    long_text = generate_text(1, 180_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        *[
            (20, "a b c d e"),
            (21, "A\tb  c\x0bd e f"),
            (22, "a b c d x"),
            (23, "É"),
            (24, "é"),
        ],
        *[
            (30, long_text),
            (31, edited(long_text, 500, 1)),
            (40, "twice"),
            (40, "twice"),
            (40, "x"),
            (None, "x"),
            (None, None),
        ],
        *[(21, "A\tb  c\x0bd e f")] * 3,
    ]
    documents = with_clashing_columns(make_corpus_df(spark, rows), "kept", "size", "id")
    actual = minhash.near_duplicates(documents, minhash.MinHashConfig(2)).collect()
    assert Counter(map(tuple, actual)) == reference_duplicate_clusters(rows, 2)
    assert (21, 5, 20, False) in actual


def test_salted_join_matches_brute_force_on_duplicates_and_null_texts(
    spark, few_rows_are_hot
):
    texts = (
        [generate_text(1, 100)] * 50
        + [edited(generate_text(2, 100), seed % 12, seed) for seed in range(60)]
        + [None] * 30
    )
    rows = list(enumerate(texts + [generate_text(seed, 100) for seed in range(3, 13)]))
    result_df = minhash.near_duplicates(
        make_corpus_df(spark, rows), minhash.MinHashConfig(2), block_size=8
    )
    assert Counter(map(tuple, result_df.collect())) == reference_duplicate_clusters(
        rows, 2
    )


def test_empty_input(spark):
    assert minhash.near_duplicates(make_corpus_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_data_dir):
    rows = zip(
        *pq.read_table(
            f"{small_data_dir}/documents.parquet", columns=["doc_id", "text"]
        )
        .to_pydict()
        .values()
    )
    actual = queries.near_duplicate_documents(spark, small_data_dir).collect()
    assert Counter(map(tuple, actual)) == reference_duplicate_clusters(rows, 2)


def test_label_components_contracts_graph_too_large_for_one_task(spark):
    edges = [
        *zip(range(150), range(1, 151)),
        *((400, leaf) for leaf in range(300, 400)),
        (-1, 900),
    ]
    result_df = label_components(
        make_df(spark, edges, a=pa.int64(), b=pa.int64()), materialize, last_edges=30
    )
    assert dict(result_df.collect()) == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
