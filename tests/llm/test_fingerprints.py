import random
from collections import Counter
from statistics import mean

from pyspark.sql import functions as F

from chainkpi.llm.fingerprints import fingerprint, fingerprint_similarity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    get_executed_plan,
    generate_text,
    with_clashing_columns,
)


def test_collision_rate_approximates_weighted_jaccard_similarity(spark):
    rng = random.Random(3)
    weight_samplers = {
        "same terms, other weights": lambda: (1, 4),
        "random weights": lambda: (rng.randrange(6), rng.randrange(6)),
        "few heavy terms": lambda: (
            (40, 30) if rng.random() < 0.05 else rng.choice([(1, 0), (0, 1)])
        ),
        "sets": lambda: rng.choice([(1, 1), (1, 1), (1, 0), (0, 1)]),
        "disjoint": lambda: rng.choice([(2, 0), (0, 1)]),
    }
    texts, cases = [], []
    for name, sample_weights in [*weight_samplers.items()] * 40:
        term_weights = {
            f"t{len(texts)}x{term}": sample_weights()
            for term in range(rng.choice([20, 400]))
        }
        left, right = (
            Counter({term: pair[side] for term, pair in term_weights.items()})
            for side in (0, 1)
        )
        texts += " ".join(left.elements()), ", ".join(right.elements()).upper()
        cases.append((name, (left & right).total() / (left | right).total()))
    fingerprints_by_case = fingerprint(make_corpus_df(spark, enumerate(texts))).groupBy(
        F.expr("doc_id DIV 2").alias("case")
    )
    pairs_df = fingerprints_by_case.agg(
        F.min("fingerprint").alias("one"), F.max("fingerprint").alias("other")
    )
    collision_rates = dict(
        pairs_df.select(
            "case", fingerprint_similarity(F.col("one"), F.col("other"))
        ).collect()
    )
    for scenario in weight_samplers:
        errors = [
            collision_rates[case] - exact
            for case, (name, exact) in enumerate(cases)
            if name == scenario
        ]
        assert abs(mean(errors)) < 0.03 and max(map(abs, errors)) < 0.25, scenario


def test_edge_case_rows(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, long_text),
        (None, "x"),
        (30, "b a"),
        (30, "b a"),
        (30, "c"),
    ]
    result_df = fingerprint(
        with_clashing_columns(make_corpus_df(spark, rows), "term", "fingerprint")
    )
    assert (
        "Python" not in get_executed_plan(result_df)
        and get_executed_plan(result_df).count("Exchange") == 1
    )
    actual = result_df.collect()
    fingerprints = dict(actual)
    assert len(actual) == len(rows) - 1 and {
        len(value) for value in fingerprints.values()
    } == {512}
    assert (
        fingerprints[0]
        == fingerprints[1]
        == fingerprints[2]
        != fingerprints[3]
        == fingerprints[None]
    )
    assert fingerprints[20] == fingerprints[21]


def test_empty_input(spark):
    assert fingerprint(make_corpus_df(spark, []), samples=4).collect() == []
