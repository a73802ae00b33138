import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chainkpi.llm import quality, queries
from chainkpi.llm.text_statistics import STATISTICS, measure
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    make_df,
    get_executed_plan,
    generate_text,
    with_clashing_columns,
)


def make_labels_df(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def test_text_statistics_match_hand_computed_values():
    null_stats, text_stats, empty_stats = measure(
        pa.array([None, "Go go go go!\n12 ##\n12 ##", ""])
    ).to_pylist()
    assert null_stats == empty_stats == dict.fromkeys(STATISTICS, 0)
    assert text_stats == {
        "capital_share": 1 / 24,
        "digit_share": 4 / 24,
        "punctuation_share": 0,
        "exclamation_share": 1 / 24,
        "symbol_share": 4 / 24,
        "words": 8,
        "mean_word_bytes": 17 / 8,
        "short_word_share": 1,
        "nonword_share": 4 / 8,
        "top_word_share": 3 / 8,
        "doubled_word_share": 2 / 8,
        "repeated_word_share": 4 / 8,
        "repeated_trigram_share": 0,
        "words_per_line": 8 / 3,
        "repeated_line_share": 1 / 3,
        "finished_line_share": 1 / 3,
    }


def test_sparse_rule_ensemble_learns_conjunction_and_spark_scores_match_numpy(spark):
    rng = np.random.default_rng(1)
    statistics = {name: rng.random(3_000) for name in "wxyz"}
    true_labels = (statistics["x"] > 0.3) & (statistics["y"] <= 0.6)
    model = quality.fit_rule_ensemble(
        statistics,
        (true_labels ^ (rng.random(3_000) < 0.03)).astype(float),
        penalty=5e-3,
    )
    assert len(model.weights) < 15 and {"x", "y"} <= {
        condition.statistic for condition in next(iter(model.weights))
    }
    rule_matches = [
        np.all([condition.holds(statistics) for condition in rule], axis=0)
        for rule in model.weights
    ]
    expected = 1 / (
        1
        + np.exp(
            -model.intercept - np.array(list(model.weights.values())) @ rule_matches
        )
    )
    scores_df = spark.createDataFrame(pa.table(statistics)).select(
        model.probability(F.struct(*statistics))
    )
    assert [row[0] for row in scores_df.collect()] == pytest.approx(
        expected
    ) and "Python" not in get_executed_plan(scores_df)
    assert np.mean((expected > 0.5) == true_labels) > 0.98


def test_handles_edge_case_documents_and_labels(spark):
    rows = [
        (i, generate_text(i, 80) if i % 2 else "BUY NOW $$$ " * i)
        for i in range(100, 200)
    ]
    labels = [(i, i % 2) for i, _ in rows] + [
        (100, 0),
        (101, 0),
        (102, None),
        (103, 7),
        (None, 1),
        (999, 1),
    ]
    rows += [*enumerate(EDGE_CASE_TEXTS), (None, generate_text(1, 80)), rows[0]]
    rows += [(20, "BUY NOW $$$ " * 200_000), (21, generate_text(2, 200_000))]
    documents = with_clashing_columns(make_corpus_df(spark, rows), "score", "quality")
    model = queries.fit_quality_model(documents, make_labels_df(spark, labels))
    scored_rows = quality.score(documents, model).collect()
    assert [(row.doc_id, row.statistics) for row in scored_rows] == [
        (doc_id, "mine") for doc_id, _ in rows
    ]
    scores = {row.doc_id: row.score for row in scored_rows}
    assert 0 < scores[0] == scores[1] < 1 and scores[20] < 0.3 < min(
        scores[None], scores[21]
    )
    flipped_labels = [
        (i, 1 - label if zlib.crc32(str(i).encode()) % 5 == 0 else label)
        for i, label in labels[:100]
    ]
    assert (
        queries.fit_quality_model(
            documents, make_labels_df(spark, flipped_labels + labels[100:])
        )
        == model
    )


def test_handles_empty_labels_and_empty_corpus(spark):
    model = quality.fit(make_corpus_df(spark, [(1, "text")]), make_labels_df(spark, []))
    assert quality.score(make_corpus_df(spark, [(1, "text")]), model).first()[2:] == (
        0.5,
        1,
    )
    assert (
        quality.score(
            make_corpus_df(spark, []),
            quality.fit(make_corpus_df(spark, []), make_labels_df(spark, [(1, 1)])),
        ).collect()
        == []
    )


def test_quality_job_is_accurate_on_held_out_labels(spark, data_dir):
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }
    scored_rows = queries.quality_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored_rows)
    assert (
        np.mean(
            [
                row.predicted == true_labels[row.doc_id]
                for row in scored_rows
                if row.held_out and row.doc_id in true_labels
            ]
        )
        > 0.95
    )
