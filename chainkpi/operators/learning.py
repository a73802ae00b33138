"""Deterministic ML operators: naive Bayes classification of posts and k-means segmentation of holders."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainkpi.functions.text import words
from chainkpi.operators.sentiment import POST_KEY
from chainkpi.session import materialize

# Feature hashing bounds the size of the model, and therefore of its broadcast.
_NUM_HASH_FEATURES = 2**20
# Log odds are stored as fixed-point integers so that their sum is independent of summation order.
_FIXED_POINT_SCALE = 10**9
_CENTROID_DECIMALS = 9
_POINTS_PER_TASK = 50_000
_MIN_TRAINING_TASKS = 4
_MAX_TRAINING_TASKS = 8_000


def classify_posts(
    posts: DataFrame, training_df: DataFrame, smoothing: float = 2.0
) -> DataFrame:
    """Score `posts` with naive Bayes on word presence, replacing ``clean_text`` with ``p_bullish``.

    `training_df` has ``clean_text`` and a ``label`` of 1 or -1. If either class is missing, every post scores 0.5.
    """
    passthrough_cols = [column for column in posts.columns if column != "clean_text"]
    bullish_count, bearish_count = training_df.selectExpr(
        "count_if(label = 1)", "count_if(label = -1)"
    ).first()
    if not bullish_count or not bearish_count:
        return posts.select(*passthrough_cols, F.lit(0.5).alias("p_bullish"))
    weights = F.broadcast(_compute_word_log_odds(training_df, smoothing))
    logit = F.coalesce(F.sum("log_odds"), F.lit(0)) / _FIXED_POINT_SCALE + math.log(
        bullish_count / bearish_count
    )
    weighted_words = _hash_words(posts, passthrough_cols).join(weights, "slot", "left")
    return weighted_words.groupBy(*passthrough_cols).agg(
        (1 / (1 + F.exp(-logit))).alias("p_bullish")
    )


def _hash_words(posts: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    distinct_words = posts.select(
        *passthrough_cols,
        F.explode_outer(F.array_distinct(words(F.lower("clean_text")))).alias("word"),
    )
    return distinct_words.selectExpr(
        *passthrough_cols,
        f"nvl2(word, pmod(xxhash64(word), {_NUM_HASH_FEATURES}), NULL) AS slot",
    )


def _compute_word_log_odds(training_df: DataFrame, smoothing: float) -> DataFrame:
    by_feature = (
        _hash_words(training_df, [*POST_KEY, "label"])
        .filter("slot IS NOT NULL")
        .groupBy("slot")
    )
    counts = by_feature.agg(
        (F.count_if(F.col("label") == 1) + smoothing).alias("bullish"),
        (F.count_if(F.col("label") == -1) + smoothing).alias("bearish"),
    )
    normalization = counts.agg(F.sum("bearish") / F.sum("bullish")).scalar()
    log_odds = F.log(F.col("bullish") / F.col("bearish") * normalization)
    return counts.select(
        "slot", (log_odds * _FIXED_POINT_SCALE).cast("bigint").alias("log_odds")
    )


def segment(
    df: DataFrame, feature_cols: Sequence[str], num_segments: int, seed: int = 1
) -> DataFrame:
    """Add ``segment``, the index of the nearest of up to `num_segments` k-means centroids, sorted in ascending order.

    Duplicate points are collapsed into one weighted point for training. Points are sorted and centroids are
    rounded to nine decimals, so the result does not depend on task completion order.
    """
    df = materialize(df)
    points = df.groupBy(F.array(*feature_cols).alias("point")).count()
    centroids = [row.point for row in points.take(num_segments + 1)]
    if len(centroids) > num_segments:
        num_partitions = min(
            df.count() // _POINTS_PER_TASK + _MIN_TRAINING_TASKS, _MAX_TRAINING_TASKS
        )
        sorted_points = points.repartition(
            num_partitions, "point"
        ).sortWithinPartitions("point")
        kmeans = KMeans(
            k=num_segments,
            seed=seed,
            weightCol="count",
            initSteps=num_segments,
            tol=1e-3,
        )
        model = kmeans.fit(
            sorted_points.withColumn("features", array_to_vector("point"))
        )
        centroids = [
            centroid.round(_CENTROID_DECIMALS).tolist()
            for centroid in model.clusterCenters()
        ]
    distance_exprs = [
        " + ".join(
            f"pow({name} - {value}D, 2)" for name, value in zip(feature_cols, centroid)
        )
        for centroid in sorted(centroids)
    ]
    distance_structs = ", ".join(
        f"struct({distance} AS distance, {index} AS id)"
        for index, distance in enumerate(distance_exprs)
    )
    return df.withColumn(
        "segment",
        F.expr(f"array_min(array({distance_structs})).id" if centroids else "0"),
    )
