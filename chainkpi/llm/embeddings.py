"""Near-duplicate vector detection by multi-index hashing (Norouzi, Punjani and Fleet, 2012) of learned binary codes.

Each substring of the code is the key of one hash table. Vectors that share a bucket are candidates if their full
codes are close in Hamming distance. Embeddings are fetched only for candidates, which are then verified by cosine
similarity. A pair is counted only in the first table in which it collides. Skewed buckets are compared in tiles,
and pairs are never shuffled.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainkpi.llm.batches import pack_lists, sliced_udf
from chainkpi.llm.binary_codes import (
    MAX_SUBSTRING_BITS,
    Quantiser,
    fit_quantiser,
    l2_normalise,
)
from chainkpi.llm.components import label_components, union_sets
from chainkpi.llm.tiles import map_tiles, pairs, assign_tile
from chainkpi.operators.joins import lookup_join, salted_join
from chainkpi.session import StageFn, materialize, staging

_VALID_VECTOR_FILTER = """
    vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x <> 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))
"""


@dataclass(frozen=True)
class VectorSearchConfig:
    """Settings for the near-duplicate vector search.

    `threshold` is the minimum cosine similarity for a link, and `recall` is the target recall at that similarity.
    The quantiser is fitted on at most `sample_size` vectors. Substring length scales with the largest label group,
    so that a bucket holds about `bucket_size` unrelated vectors. Buckets larger than `block_size` are split into
    blocks of about that size.
    """

    threshold: float = 0.93
    recall: float = 0.995
    sample_size: int = 4_000
    bucket_size: int = 16
    block_size: int = 500


def find_near_duplicates(
    vectors: DataFrame, config: VectorSearchConfig = VectorSearchConfig()
) -> DataFrame:
    """Link rows of ``vec_id, embedding, label`` that have the same label and a high cosine similarity.

    Returns for each row: ``vec_id``, ``n_links`` (the number of other rows linked directly), ``component_id`` (the
    minimum id in its connected component) and ``kept``. Similarity is computed in double precision, and no link is
    below the threshold. Other columns are dropped.

    A row has no links if its id or label is null, or its vector is null, zero, or has a null or non-finite
    element. Vectors of different dimensions never link. Exact duplicates link with each other, and rows that
    share an id belong to the same component.
    """
    digest = F.struct(
        F.xxhash64("label", "embedding").alias("high"),
        F.xxhash64("embedding", "label").alias("low"),
    )
    rows = vectors.select(F.col("vec_id").cast("bigint"), "embedding", "label")
    rows = rows.withColumn("content", F.when(F.expr(_VALID_VECTOR_FILTER), digest))
    with staging(vectors.sparkSession) as stage:
        value_aggs = [F.first(name).alias(name) for name in ("label", "embedding")]
        node_aggs = F.min("vec_id").alias("node"), F.count("*").alias("copies")
        deduped = stage(
            rows.filter("content IS NOT NULL")
            .groupBy("content")
            .agg(*value_aggs, *node_aggs)
        )
        links = stage(
            _find_links(
                deduped, _fit_quantiser_on_sample(deduped, config), config, stage
            )
        )

        exact_links = deduped.selectExpr("content", "node", "copies - 1 AS n_links")
        link_counts = (
            exact_links.union(links.select(*exact_links.columns))
            .groupBy("content", "node")
            .sum("n_links")
        )
        link_counts = stage(
            link_counts.toDF(*exact_links.columns).filter("n_links > 0")
        )
        members = salted_join(
            rows.select("vec_id", "content"),
            link_counts,
            ["content"],
            "left",
            ["vec_id"],
            stage,
        )
        members = stage(members.drop("content"))
        edges = (
            links.select("node", "leader")
            .union(members.select("vec_id", "node"))
            .toDF("a", "b")
            .filter("a <> b")
        )
        components = label_components(edges.distinct(), stage).withColumnRenamed(
            "node", "vec_id"
        )
        result = members.join(components, "vec_id", "left").selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component, vec_id) AS component_id",
        )
        return materialize(result.withColumn("kept", F.expr("vec_id <=> component_id")))


def _fit_quantiser_on_sample(
    deduped: DataFrame, config: VectorSearchConfig
) -> Quantiser:
    """Fit a quantiser on the sampled vectors that have the most common dimension."""
    max_label_count = deduped.groupBy("label").count().agg(F.max("count")).first()[0]
    if not max_label_count:
        return fit_quantiser(np.ones((1, 1)), 0, config.threshold, config.recall)
    sample = (
        deduped.orderBy("content")
        .limit(config.sample_size)
        .select("embedding")
        .toArrow()[0]
        .combine_chunks()
    )
    dimension = Counter(sample.value_lengths().to_pylist()).most_common(1)[0][0]
    bits = min(
        max(math.ceil(math.log2(max_label_count / config.bucket_size)), 0),
        MAX_SUBSTRING_BITS,
    )
    return fit_quantiser(
        _unit_vectors_with_dimension(sample, dimension)[1],
        bits,
        config.threshold,
        config.recall,
    )


def _unit_vectors_with_dimension(
    vectors: pa.ListArray, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the `vectors` with the given `dimension`, and those vectors as L2-normalised matrix rows."""
    mask = vectors.value_lengths().to_numpy() == dimension
    return mask, l2_normalise(
        vectors.filter(mask).flatten().to_numpy().astype(float).reshape(-1, dimension)
    )


def _encode(quantiser: Quantiser, vectors: pa.ListArray) -> pa.ListArray:
    """Encode `vectors`. Those not of the quantiser's dimension get code 0, so they are compared exhaustively."""
    mask, unit_vectors = _unit_vectors_with_dimension(vectors, len(quantiser.centre))
    codes = np.zeros((len(vectors), quantiser.tables), np.int32)
    codes[mask] = quantiser.substrings(unit_vectors)
    return pack_lists(codes.ravel(), np.arange(0, codes.size + 1, quantiser.tables))


def _find_links(
    deduped: DataFrame, quantiser: Quantiser, config: VectorSearchConfig, stage: StageFn
) -> DataFrame:
    """Return the link count and local component leader of each vector, for each tile in which it has links."""
    code = sliced_udf(partial(_encode, quantiser), "array<int>")("embedding")
    blocking_key = F.xxhash64("label", F.size("embedding"))
    encoded = stage(
        deduped.select("content", blocking_key.alias("kind"), code.alias("code"))
    )
    entries = encoded.select("*", F.posexplode("code").alias("table", "substring"))
    entries = entries.select(
        "content",
        "code",
        "table",
        F.xxhash64("kind", "table", "substring").alias("bucket"),
    )
    skewed_buckets = stage(
        entries.groupBy("bucket").count().filter(F.col("count") > config.block_size)
    )
    n_blocks = F.coalesce(F.ceil(F.col("count") / config.block_size), F.lit(1))
    entries = lookup_join(
        entries, skewed_buckets, ["bucket"], "left", ["content"], stage
    )
    entries = entries.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    )
    block = F.pmod("content.high", n_blocks)
    tiled = entries.select(
        "content",
        "code",
        "table",
        *assign_tile(F.col("bucket"), block, F.col("partner")),
    )

    candidates = map_tiles(
        tiled, partial(_retrieve_candidates, quantiser.radius), tiled.schema.toDDL()
    )
    schema = "content struct<high:bigint,low:bigint>, node bigint, n_links bigint, leader bigint"
    rerank = partial(_rerank_candidates, quantiser.radius, config.threshold)
    return map_tiles(candidates.join(deduped.drop("label"), "content"), rerank, schema)


def _iter_candidate_pairs(
    radius: int, rows: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    codes = rows["code"].flatten().to_numpy().reshape(len(rows), -1)
    tables = rows["table"].to_numpy()
    for left, right in pairs(rows, offsets):
        distances = np.bitwise_count(codes[left] ^ codes[right])
        is_candidate = (distances.argmin(axis=1) == tables[left]) & (
            distances.sum(axis=1) <= radius
        )
        yield left[is_candidate], right[is_candidate]


def _retrieve_candidates(
    radius: int, rows: pa.RecordBatch, offsets: np.ndarray
) -> pa.RecordBatch:
    has_candidate = np.zeros(len(rows), bool)
    for left, right in _iter_candidate_pairs(radius, rows, offsets):
        has_candidate[left] = has_candidate[right] = True
    return rows.filter(has_candidate)


def _rerank_candidates(
    radius: int, threshold: float, rows: pa.RecordBatch, offsets: np.ndarray
) -> pa.RecordBatch:
    dimensions = rows["embedding"].value_lengths().to_numpy()
    copies = rows["copies"].to_numpy()
    n_links = np.zeros(len(rows), np.int64)
    leaders = np.arange(len(rows))
    for dimension in np.unique(dimensions):
        mask, unit_vectors = _unit_vectors_with_dimension(rows["embedding"], dimension)
        vector_indices = np.cumsum(mask) - 1
        for left, right in _iter_candidate_pairs(radius, rows, offsets):
            left, right = left[mask[left]], right[mask[left]]
            is_linked = (
                np.vecdot(
                    unit_vectors[vector_indices[left]],
                    unit_vectors[vector_indices[right]],
                )
                >= threshold
            )
            left, right = left[is_linked], right[is_linked]
            np.add.at(n_links, np.append(left, right), copies[np.append(right, left)])
            union_sets(leaders, left, right)
    columns = {"content": rows["content"], "node": rows["node"], "n_links": n_links}
    return pa.record_batch(columns | {"leader": rows["node"].take(leaders)}).filter(
        n_links > 0
    )
