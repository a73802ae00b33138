import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from chainkpi.llm import queries
from chainkpi.llm.passages import PassageSearchConfig, remove_duplicate_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    generate_text,
    with_clashing_columns,
)


def reference_passage_dedup(rows, min_words):
    """Deduplicate passages by brute force, checking every `min_words`-word sliding window of every text."""
    docs_by_window = defaultdict(set)
    tokenized_docs = []
    for doc_id, text in rows:
        words_with_spaces = re.findall(r"\S+\s*", text or "", re.ASCII)
        words = (text or "").encode().split()
        windows = [
            hash(tuple(words[start : start + min_words]))
            for start in range(len(words) - min_words + 1)
        ]
        tokenized_docs.append((doc_id, text, words_with_spaces, windows))
        for window in windows:
            docs_by_window[window].add((doc_id is None, doc_id))
    for doc_id, text, words_with_spaces, windows in tokenized_docs:
        repeated, removed = set(), set()
        for start, window in enumerate(windows):
            if len(docs_by_window[window]) > 1:
                repeated.update(range(start, start + min_words))
            if min(docs_by_window[window]) != (doc_id is None, doc_id):
                removed.update(range(start, start + min_words))
        remaining_words = (
            word
            for position, word in enumerate(words_with_spaces)
            if position not in removed
        )
        deduped_text = text and re.match(r"\s*", text, re.ASCII)[0] + "".join(
            remaining_words
        )
        yield doc_id, deduped_text, len(words_with_spaces), len(repeated), len(removed)


def summarize_rows(rows):
    return Counter(
        (row.doc_id, row.text, row.n_words, row.repeated_words, row.removed_words)
        for row in rows
    )


@pytest.mark.parametrize(
    "search",
    [
        PassageSearchConfig(12, 3),
        PassageSearchConfig(12, 2, block_size=5),
        PassageSearchConfig(9, 9, 4),
    ],
)
def test_random_texts_from_two_word_vocabulary_match_brute_force(spark, search):
    rng = random.Random(5)
    rows = [
        (i - 50, " ".join(rng.choices(["a", "bé"], k=rng.randrange(60))))
        for i in range(120)
    ]
    actual = remove_duplicate_passages(make_corpus_df(spark, rows), search).collect()
    assert summarize_rows(actual) == Counter(
        reference_passage_dedup(rows, search.min_words)
    )


def test_removes_only_passages_of_at_least_50_words(spark):
    passage_50 = generate_text(1, 50)
    passage_49 = generate_text(2, 49)
    rows = [
        (i, f"start{i}\n{passage_50}\nmiddle{i} {passage_49} end{i}") for i in range(40)
    ]
    actual = (
        remove_duplicate_passages(
            make_corpus_df(spark, rows), PassageSearchConfig(block_size=7)
        )
        .orderBy("doc_id")
        .collect()
    )
    assert actual[0].text == rows[0][1] and actual[0].passages == [(1, 50, False)]
    for i, row in enumerate(actual[1:], 1):
        assert (
            row.text == f"start{i}\nmiddle{i} {passage_49} end{i}"
            and row.passages == [(1, 50, True)]
        )


def test_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    intra_doc_passage = generate_text(2, 70)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[
            (20, long_text),
            (21, f" {long_text[500_000:505_000]} "),
            (22, f"{intra_doc_passage}\n{intra_doc_passage}"),
            (23, "la " * 5_000),
        ],
        *[
            (24, "x " + "la " * 900 + "y " + "la " * 60),
            (30, generate_text(3, 80)),
            (30, generate_text(3, 80)),
            (None, generate_text(3, 90)),
        ],
    ]
    actual = remove_duplicate_passages(
        with_clashing_columns(
            make_corpus_df(spark, rows), "n_words", "start", "suffixes"
        )
    ).collect()
    assert summarize_rows(actual) == Counter(reference_passage_dedup(rows, 50))
    assert {(row.version, row.owner, row.found, row["a.b"]) for row in actual} == {
        ("mine",) * 4
    }


def test_deduplicates_passage_across_different_texts_with_same_id(spark):
    actual = remove_duplicate_passages(
        make_corpus_df(
            spark, [(1, f"a {generate_text(1, 60)}"), (1, f"b {generate_text(1, 60)}")]
        )
    ).collect()
    assert sorted(row.removed_words for row in actual) == [0, 60]


def test_salted_join_matches_brute_force_on_skewed_passage(spark, few_rows_are_hot):
    rows = [
        (i, f"{generate_text(i, 20)} {generate_text(1_000 + i * (i % 3), 60)}")
        for i in range(120)
    ]
    actual = remove_duplicate_passages(
        make_corpus_df(spark, rows), PassageSearchConfig(block_size=7)
    ).collect()
    assert summarize_rows(actual) == Counter(reference_passage_dedup(rows, 50))


def test_empty_input(spark):
    assert remove_duplicate_passages(make_corpus_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    rows = zip(
        *pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
        .to_pydict()
        .values()
    )
    assert summarize_rows(
        queries.repeated_passages(spark, data_dir).collect()
    ) == Counter(reference_passage_dedup(rows, 50))
