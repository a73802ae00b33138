"""Lexicon-based sentiment scoring for social posts.

The rules for capitalization, degree modifiers, negation and contrast are a subset of those in Hutto and
Gilbert, "VADER: A Parsimonious Rule-based Model for Sentiment Analysis of Social Media Text" (2014).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainkpi.functions.text import clean_text, words
from chainkpi.operators.feeds import POLL_ORDER
from chainkpi.operators.joins import lookup_join
from chainkpi.operators.keyed import first_per_key

POST_KEY = ("coin", "msg_id")


@dataclass(frozen=True)
class LexiconRules:
    """Parameters for adjusting a lexicon word's weight based on its context."""

    capitals_boost: float = 0.733
    negation_factor: float = -0.74
    negation_reach: int = 3
    contrast_word: str = "but"
    before_contrast: float = 0.5
    after_contrast: float = 1.5
    # A total valence s is normalized to s / sqrt(s * s + damping), which lies between -1 and 1.
    damping: float = 15.0


def deduplicate_posts(
    raw_posts: DataFrame, key_cols: Sequence[str] = POST_KEY
) -> DataFrame:
    """Keep the first polled version of each post per coin, with its ``clean_text``. Later edits are ignored."""
    posts = first_per_key(raw_posts, key_cols, [*POLL_ORDER, "entry_no"])
    return posts.withColumn("clean_text", clean_text("text")).drop("text")


def compute_lexicon_scores(
    posts: DataFrame,
    lexicon: DataFrame,
    rules: LexiconRules = LexiconRules(),
    key_cols: Sequence[str] = POST_KEY,
) -> DataFrame:
    """Replace each post's ``clean_text`` with its ``sentiment_score`` and its number of lexicon ``hits``.

    `lexicon` has the columns ``token, kind, weight``, where kind is valence, degree or negation. Every step
    groups by post, so the output of `deduplicate_posts` is not shuffled again.
    """
    passthrough_cols = [column for column in posts.columns if column != "clean_text"]
    tokens = (
        posts.withColumn("mixed_case", F.col("clean_text").rlike("[a-z]"))
        .select(
            *passthrough_cols,
            "mixed_case",
            F.posexplode_outer(words("clean_text")).alias("place", "word")
        )
        .withColumn("token", F.lower("word"))
    )
    weighted_tokens = lookup_join(
        tokens, lexicon.fillna(0.0, "weight"), ["token"], "left"
    )
    is_contrast = F.col("token") == rules.contrast_word
    # Other tokens only affect distance, which `place` preserves. Keep each post's first row so no post is dropped.
    relevant_tokens = weighted_tokens.filter(
        F.col("kind").isNotNull() | is_contrast | F.expr("coalesce(place, 0) = 0")
    )

    post_window = Window.partitionBy(*key_cols).orderBy("place")
    full_post_window = post_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    degree_boost = F.expr("max(IF(kind = 'degree', weight, NULL))").over(
        post_window.rangeBetween(-1, -1)
    )
    is_negated = F.expr("max(kind = 'negation')").over(
        post_window.rangeBetween(-rules.negation_reach, -1)
    )
    contrast_position = F.min(F.when(is_contrast, F.col("place"))).over(
        full_post_window
    )

    sign = F.signum("weight")
    caps_boost = F.when(
        F.expr("mixed_case AND word = upper(word)"), rules.capitals_boost
    ).otherwise(0.0)
    valence = (
        (
            F.col("weight")
            + sign * caps_boost
            + sign * F.coalesce(degree_boost, F.lit(0.0))
        )
        * F.when(is_negated, rules.negation_factor).otherwise(1.0)
        * F.when(F.col("place") < contrast_position, rules.before_contrast)
        .when(F.col("place") > contrast_position, rules.after_contrast)
        .otherwise(1.0)
    )
    total_valence = F.coalesce(F.sum("valence"), F.lit(0.0))
    return (
        relevant_tokens.withColumn(
            "valence", F.when(F.col("kind") == "valence", valence)
        )
        .groupBy(*passthrough_cols)
        .agg(
            F.count("valence").alias("hits"),
            F.round(
                total_valence / F.sqrt(total_valence * total_valence + rules.damping), 4
            ).alias("sentiment_score"),
        )
    )


def score_post_outcomes(
    raw_posts: DataFrame, lexicon: DataFrame, rules: LexiconRules = LexiconRules()
) -> DataFrame:
    """Deduplicate and score the posts from the social feeds, keeping every failure record.

    ``weighted_score`` is the mean of the author's self-reported sentiment and the lexicon score.
    """
    # Give each failure its own key so it survives deduplication and the feeds are parsed only once.
    key_cols = [*POST_KEY, "failed_entry"]
    keyed_df = raw_posts.drop("label").selectExpr(
        "*", "nvl2(failure, struct(seq, entry_no), NULL) AS failed_entry"
    )
    scored_df = compute_lexicon_scores(
        deduplicate_posts(keyed_df, key_cols), lexicon, rules, key_cols
    ).drop("failed_entry")
    return scored_df.selectExpr(
        "*", "(sentiment + sentiment_score) / 2 AS weighted_score"
    )
