"""Tests for text cleaning, number parsing and lexicon-based sentiment scoring. All posts are synthetic."""

import itertools
import math
import random
import re

import pytest

from chainkpi.functions.text import clean_text, leading_integer, to_double, to_integer
from chainkpi.operators.sentiment import LexiconRules, compute_lexicon_scores
from chainkpi.sources.tables import LEXICON
from tests.support import assert_rows_equal, make_df, collect_rows

LEXICON_ROWS = [
    ("good", "valence", 2.0),
    ("bad", "valence", -1.5),
    ("meh", "valence", None),
    ("very", "degree", 0.3),
    ("barely", "degree", -0.4),
    ("not", "negation", None),
]


def apply_to_texts(spark, function, texts):
    return dict(
        collect_rows(
            make_df(spark, "text string", [(text,) for text in texts]).select(
                "text", function("text")
            )
        )
    )


def reference_clean_text(text):
    return re.sub(
        r"#|\n|@\S+|https?://\S*|\S+@\S+|[^a-zA-Z ]+",
        "",
        re.sub("[0-9]+", "number", text),
    )


def reference_sentiment_score(text):
    lexicon = {token: (kind, weight or 0) for token, kind, weight in LEXICON_ROWS}
    words = text.split()
    entries = [lexicon.get(word.lower(), (None, 0)) for word in words]
    contrast_index = next(
        (i for i, word in enumerate(words) if word.lower() == "but"), None
    )
    valences = []
    for i, (kind, valence) in enumerate(entries):
        if kind != "valence":
            continue
        sign = (valence > 0) - (valence < 0)
        if words[i].isupper() and not text.isupper():
            valence += 0.733 * sign
        if i and entries[i - 1][0] == "degree":
            valence += entries[i - 1][1] * sign
        if any(prev_kind == "negation" for prev_kind, _ in entries[max(0, i - 3) : i]):
            valence *= -0.74
        if contrast_index is not None:
            valence *= 0.5 if i < contrast_index else 1.5
        valences.append(valence)
    return len(valences), round(sum(valences) / math.sqrt(sum(valences) ** 2 + 15), 4)


def test_clean_text_examples(spark):
    expected = {
        "$BTC.X up 20% #moon @bob https://t.example/a1 wow!": "BTCX up number moon   wow",
        "@bob\N{NO-BREAK SPACE}great day": "great day",
        "up\ndown": "updown",
        "mail me@host.example now": "mail  now",
        "HTTP://loud.example": "HTTPloudexample",
        "📉": "",
    }
    assert apply_to_texts(spark, clean_text, expected) == expected


def test_clean_text_matches_reference_implementation(spark):
    fragments = ["a", "h", "@", "#", ".", " ", "\t", "\n"]
    texts = {
        "".join(combination)
        for size in range(6)
        for combination in itertools.product(fragments, repeat=size)
    }
    fragments += [
        "http://",
        "https:/",
        "7",
        "é",
        "📉",
        "\N{NO-BREAK SPACE}",
        "\N{EM SPACE}",
        "Word",
    ]
    rng = random.Random(1)
    texts |= {
        "".join(rng.choices(fragments, k=rng.randint(6, 16))) for _ in range(30_000)
    }
    assert apply_to_texts(spark, clean_text, texts) == {
        text: reference_clean_text(text) for text in texts
    }


def test_clean_text_handles_very_long_words_without_truncation(spark):
    size = 300_000
    expected = {
        "ah" * size: "ah" * size,
        "a." * size: "a" * size,
        "#" * size: "",
        "\t." * size + "x": "x",
    }
    expected |= {"a" * size + "@b end": " end", "a " * size: "a " * size}
    assert apply_to_texts(spark, clean_text, expected) == expected


def test_lexicon_scores_match_reference_implementation(spark):
    vocabulary = [
        "good",
        "GOOD",
        "Bad",
        "BAD",
        "MEH",
        "very",
        "barely",
        "NOT",
        "but",
        "BUT",
        "x",
        "Y",
        "",
    ]
    rng = random.Random(2)
    texts = [
        " ".join(rng.choices(vocabulary, k=rng.randint(0, 9))) for _ in range(2_000)
    ]
    posts = make_df(
        spark,
        "coin string, msg_id bigint, clean_text string",
        [("BTC", *post) for post in enumerate(texts)],
    )
    expected = [
        ("BTC", msg_id, *reference_sentiment_score(text))
        for msg_id, text in enumerate(texts)
    ]
    assert_rows_equal(
        compute_lexicon_scores(posts, make_df(spark, LEXICON.schema, LEXICON_ROWS)),
        expected,
    )


def test_lexicon_rules_are_configurable(spark):
    posts = make_df(
        spark,
        "coin string, msg_id bigint, clean_text string",
        [("ETH", 1, "not at all good")],
    )
    rules = LexiconRules(negation_reach=2, damping=12.0)
    assert_rows_equal(
        compute_lexicon_scores(
            posts, make_df(spark, LEXICON.schema, LEXICON_ROWS), rules
        ),
        [("ETH", 1, 1, 0.5)],
    )


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            leading_integer,
            {
                "12.7": 12,
                " -3 nodes": -3,
                "+4": 4,
                "about 40": None,
                "": None,
                "9" * 20: None,
            },
        ),
        (to_integer, {"60": 60, "-1": -1, "60.0": None, " 60": None, "60\n": None}),
        (
            to_double,
            {
                "1.5": 1.5,
                "-.5": -0.5,
                "2e3": 2000.0,
                "NaN": None,
                "1d": None,
                "1,5": None,
                ".": None,
            },
        ),
    ],
)
def test_parses_numbers_from_text(spark, function, expected):
    assert apply_to_texts(spark, function, expected) == expected
