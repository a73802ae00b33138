"""Near-duplicate document detection with bottom-k MinHash (Cohen and Kaplan, 2007).

1. Sketch each document as the k smallest hashes of its word shingles, using a single hash function.
2. Deduplicate identical shingle sets, keeping the first document as the representative.
3. Build an inverted index over the sketch values. Prefix filtering indexes each document under only its rarest
   values, just enough that any similar document shares one. This keeps boilerplate from generating candidates.
4. Within each posting list, estimate similarity from the k smallest values in the union of two sketches. The
   connected components of the candidate pairs form candidate groups.
5. Within each candidate group, verify matches with the exact Jaccard similarity of the full shingle sets.

Posting lists and candidate groups are compared in bounded-size tiles, which emit a spanning forest, not all pairs.
Joins on a sketch value, shingle set or group are salted for skewed keys.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainkpi.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    pack_lists,
    concat_ranges,
    run_offsets,
    sliced_udf,
    iter_slices,
    make_struct_array,
    flatten_lists,
)
from chainkpi.llm.columns import unique_column_name, null_to_max_long
from chainkpi.llm.components import label_components, union_sets
from chainkpi.llm.tiles import LEFT, pairs, find_spanning_edges
from chainkpi.llm.words import RollingHash, split_words
from chainkpi.operators.joins import lookup_join, salted_join
from chainkpi.session import StageFn, materialize, staging

BLOCK_SIZE = 64
# Documents with more shingles than this count proportionally more towards the block size.
_SHINGLES_PER_WEIGHT = 1_000
_MAX_MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class MinHashConfig:
    """Documents match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `threshold`.

    Text is split into words on ASCII whitespace, with A to Z lowercased. A text shorter than `shingle_words` forms
    a single shingle. Shingles are compared by 64-bit hash. The false negative rate is at most `miss_rate` for
    pairs exactly at the threshold, and much lower for pairs above it.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 64
    miss_rate: float = 1e-5

    @property
    def least_agreement(self) -> int:
        """Minimum number of values in a full union sketch that two documents must share to be a candidate pair."""
        size, threshold = self.sketch_size, self.threshold
        probabilities = (
            math.comb(size, count)
            * threshold**count
            * (1 - threshold) ** (size - count)
            for count in range(size + 1)
        )
        return max(
            sum(
                cumulative <= self.miss_rate for cumulative in accumulate(probabilities)
            ),
            1,
        )


def near_duplicates(
    documents: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and ``kept`` per row.

    A text that is null or has no words matches nothing. Every row is treated as a document, even if its id is null
    or duplicated; null ids sort last. Other columns are dropped. `block_size` limits how many documents a task
    compares at once and does not affect the result.
    """
    rows = _with_group_representative(documents, similarity, block_size)
    rows = rows.selectExpr(
        "origin.doc_id", "size AS n_shingles", "first.doc_id AS component_id"
    )
    return rows.withColumn("kept", F.expr("doc_id <=> component_id"))


def drop_near_duplicates(
    documents: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep exactly one row with the smallest id from each `near_duplicates` group, preserving all columns.

    Rows with no words belong to no group and are only deduplicated on id and text.
    """
    owner_col, version_col, row_number_col = (
        unique_column_name(documents, name) for name in ("owner", "version", "place")
    )
    duplicates = _with_group_representative(documents, similarity, BLOCK_SIZE).filter(
        "origin <> first"
    )
    keyed = documents.withColumns(
        {owner_col: _row_key()["owner"], version_col: _row_key()["version"]}
    )
    numbered = keyed.withColumn(
        row_number_col,
        F.row_number().over(
            Window.partitionBy(owner_col, version_col).orderBy(version_col)
        ),
    )
    duplicate_keys = duplicates.select("origin.owner", "origin.version").toDF(
        owner_col, version_col
    )
    return (
        numbered.filter(F.col(row_number_col) == 1)
        .join(duplicate_keys, [owner_col, version_col], "left_anti")
        .drop(owner_col, version_col, row_number_col)
    )


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the distinct, non-negative shingle hashes of each text in ascending order."""
    shingle_sets = []
    for text_slice in iter_slices(texts):
        words = split_words(text_slice, fold_case=True)
        lengths = np.diff(words.offsets)
        widths = np.clip(lengths, 1, shingle_words)
        counts = lengths - widths + 1
        hashes = RollingHash(words.hashes).hash(
            concat_ranges(words.offsets[:-1], counts), np.repeat(widths, counts)
        )
        hashes = (hashes >> 1).view(np.int64)
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets):
            hashes[start:end].sort()
        unique_indices = run_offsets(hashes, offsets_to_parent_indices(offsets))[:-1]
        shingle_sets += np.split(
            hashes[unique_indices], np.searchsorted(unique_indices, offsets[1:-1])
        )
    return shingle_sets


def _compute_sketches(similarity: MinHashConfig, texts: pa.Array) -> pa.StructArray:
    shingle_sets = compute_shingle_sets(texts, similarity.shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    min_hashes = np.concatenate(
        [shingles[: similarity.sketch_size] for shingles in shingle_sets]
    )
    return make_struct_array(
        size=sizes,
        content=pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
        ),
        sketch=pack_lists(
            min_hashes, lengths_to_offsets(np.minimum(sizes, similarity.sketch_size))
        ),
    )


def _row_key() -> Column:
    """Build a struct key that identifies a row and sorts by its id."""
    doc_id = F.col("doc_id").cast("bigint")
    return F.struct(
        null_to_max_long(doc_id).alias("owner"),
        F.xxhash64("text").alias("version"),
        doc_id.alias("doc_id"),
    )


def _with_group_representative(
    documents: DataFrame, similarity: MinHashConfig, block_size: int
) -> DataFrame:
    """Return each row's key (``origin``), its shingle set ``size``, and the smallest key in its group (``first``)."""
    documents = documents.select(_row_key().alias("origin"), "text")
    sketch_udf = sliced_udf(
        partial(_compute_sketches, similarity),
        "size bigint, content binary, sketch array<bigint>",
    )
    with staging(documents.sparkSession) as stage:
        sketches = stage(
            documents.select("origin", sketch_udf("text").alias("set")).select(
                "origin", "set.*"
            )
        )
        distinct_sets = stage(_distinct_shingle_sets(sketches))
        inverted_index = stage(_build_inverted_index(distinct_sets, similarity, stage))
        candidate_groups = label_components(
            _find_candidate_edges(
                inverted_index, distinct_sets, similarity, block_size, stage
            ),
            stage,
        )
        candidates = stage(
            _candidate_group_members(candidate_groups, inverted_index, distinct_sets)
        )
        components = label_components(
            _verify_candidates(candidates, documents, similarity, block_size, stage),
            stage,
        )

        grouped = distinct_sets.join(components, "node", "left").filter(
            "copies > 1 OR component IS NOT NULL"
        )
        grouped = stage(
            grouped.selectExpr(
                "content", "origin", "coalesce(component, node) AS component"
            )
        )
        representatives = stage(
            grouped.groupBy("component").agg(F.min("origin").alias("first"))
        )
        set_representatives = salted_join(
            grouped.drop("origin"),
            representatives,
            ["component"],
            "inner",
            ["content"],
            stage,
        )
        rows = salted_join(
            sketches.drop("sketch"),
            set_representatives,
            ["content"],
            "left",
            ["origin"],
            stage,
        )
        return materialize(
            rows.selectExpr("origin", "size", "coalesce(first, origin) AS first")
        )


def _distinct_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty shingle set. The ``node`` id is stable only once the rows are staged."""
    aggregations = (
        F.min("origin").alias("origin"),
        F.first("sketch").alias("sketch"),
        F.count("*").alias("copies"),
    )
    distinct_sets = (
        sketches.filter("size > 0").groupBy("content", "size").agg(*aggregations)
    )
    return distinct_sets.withColumn("node", F.monotonically_increasing_id())


def _build_inverted_index(
    distinct_sets: DataFrame, similarity: MinHashConfig, stage: StageFn
) -> DataFrame:
    """Return the prefix-filtered postings as ``group, node, rank``. Identical posting lists form a single group.

    A candidate pair shares a known minimum fraction of each sketch. With values ordered rarest first, the pair's
    first shared value therefore falls within a bounded prefix. Documents with the fewest unshared values rank lowest.
    """
    postings = distinct_sets.selectExpr("node", "explode(sketch) AS value")
    membership_hash = F.xxhash64(
        F.count("*"), F.min("node"), F.max("node"), F.bit_xor("node")
    ).alias("group")
    posting_lists = stage(
        postings.groupBy("value")
        .agg(F.count("*").alias("length"), membership_hash)
        .filter("length > 1")
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("length", "group")))[
        "group"
    ].alias("groups")
    shared_postings = salted_join(
        postings, posting_lists, ["value"], "inner", ["node"], stage
    )
    # A document's values are spread across tasks, so map-side aggregation would only increase the shuffle size.
    groups_by_node = (
        shared_postings.repartition("node").groupBy("node").agg(rarest_first)
    )
    sketch_length = F.least("size", F.lit(similarity.sketch_size))
    min_overlap = F.ceil(
        sketch_length * similarity.least_agreement / similarity.sketch_size
    )
    prefix_length = F.greatest(F.size("groups") - min_overlap + 1, F.lit(0)).cast("int")
    prefix_groups = F.explode(
        F.array_distinct(F.slice("groups", 1, prefix_length))
    ).alias("group")
    with_sizes = groups_by_node.join(distinct_sets.select("node", "size"), "node")
    return with_sizes.select(
        prefix_groups, "node", (sketch_length - F.size("groups")).alias("rank")
    )


def _find_candidate_edges(
    inverted_index: DataFrame,
    distinct_sets: DataFrame,
    similarity: MinHashConfig,
    block_size: int,
    stage: StageFn,
) -> DataFrame:
    # float32 halves the size while preserving order, and is precise enough to distinguish two sketches' values.
    sketches = distinct_sets.select("node", F.col("sketch").cast("array<float>"))
    link_fn = partial(
        _link_by_estimated_jaccard, similarity.sketch_size, similarity.least_agreement
    )
    inverted_index = inverted_index.withColumn("weight", F.lit(1.0))
    return find_spanning_edges(
        inverted_index,
        lambda assignments: assignments.join(sketches, "node"),
        link_fn,
        block_size,
        stage,
    )


def _link_by_estimated_jaccard(
    size: int, least_agreement: int, rows: pa.RecordBatch, offsets: np.ndarray
) -> np.ndarray:
    values, sketch_offsets = flatten_lists(rows["sketch"])
    lengths = np.diff(sketch_offsets)
    roots = np.arange(len(rows))
    sketches = np.full((len(rows), size), np.nan, np.float32)
    sketches[np.arange(size) < lengths[:, None]] = values
    for left, right in pairs(rows, offsets):
        is_unlinked = roots[left] != roots[right]
        left = left[is_unlinked]
        right = right[is_unlinked]
        merged = np.sort(np.hstack([sketches[left], sketches[right]]))
        is_shared = merged[:, 1:] == merged[:, :-1]
        overlap = np.count_nonzero(is_shared, axis=1)
        union_size = lengths[left] + lengths[right] - overlap
        # Each shared value appears twice, so the nth is in the union sketch if it ends by position size + n.
        match_counts = np.count_nonzero(
            is_shared[:, : size + least_agreement - 1], axis=1
        )
        is_similar = match_counts * size >= least_agreement * np.minimum(
            union_size, size
        )
        union_sets(roots, left[is_similar], right[is_similar])
    return roots


def _candidate_group_members(
    candidate_groups: DataFrame, inverted_index: DataFrame, distinct_sets: DataFrame
) -> DataFrame:
    weight = F.greatest(F.col("size") / _SHINGLES_PER_WEIGHT, F.lit(1.0)).alias(
        "weight"
    )
    ranked = candidate_groups.join(
        inverted_index.groupBy("node").agg(F.min("rank").alias("rank")), "node"
    )
    return ranked.join(distinct_sets, "node").select(
        F.col("component").alias("group"), "node", weight, "rank", "origin"
    )


def _verify_candidates(
    candidates: DataFrame,
    documents: DataFrame,
    similarity: MinHashConfig,
    block_size: int,
    stage: StageFn,
) -> DataFrame:
    def join_texts(assignments: DataFrame) -> DataFrame:
        by_node = assignments.groupBy("node").agg(
            F.collect_list(F.struct(*assignments.columns)).alias("seats")
        )
        by_origin = stage(by_node.join(candidates, "node").select("origin", "seats"))
        texts = lookup_join(
            documents, by_origin, ["origin"], stage=stage
        ).dropDuplicates(["origin"])
        return texts.select("text", F.inline("seats"))

    return find_spanning_edges(
        candidates,
        join_texts,
        partial(_link_by_exact_jaccard, similarity),
        block_size,
        stage,
    )


def _link_by_exact_jaccard(
    similarity: MinHashConfig, rows: pa.RecordBatch, offsets: np.ndarray
) -> np.ndarray:
    threshold = Fraction(similarity.threshold).limit_denominator(1_000_000)
    roles = rows["role"].to_numpy()
    roots = np.arange(len(rows))
    for start, end in pairwise(offsets):
        shingle_sets = compute_shingle_sets(
            rows["text"][start:end], similarity.shingle_words
        )
        n_left = np.count_nonzero(roles[start:end] == LEFT)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        overlaps = _intersection_sizes(shingle_sets, n_left)
        size_sums = sizes[: len(overlaps), None] + sizes[n_left:]
        left, right = np.nonzero(
            overlaps * threshold.denominator
            >= (size_sums - overlaps) * threshold.numerator
        )
        union_sets(roots, start + left, start + n_left + right)
    return roots


def _intersection_sizes(shingle_sets: list[np.ndarray], n_left: int) -> np.ndarray:
    """Return the intersection sizes of the first `n_left` sets with the rest, or of all pairs if `n_left` is 0.

    Computed as a product of incidence matrices, in bounded-size chunks of shared shingles.
    """
    set_indices = offsets_to_parent_indices(
        lengths_to_offsets([len(shingles) for shingles in shingle_sets])
    )
    shingle_ids = (
        pa.array(np.concatenate(shingle_sets)).dictionary_encode().indices.to_numpy()
    )
    is_shared = np.bincount(shingle_ids) > 1
    set_indices = set_indices[is_shared[shingle_ids]]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    n_shared = np.count_nonzero(is_shared)
    chunk_width = max(min(_MAX_MATRIX_CELLS // len(shingle_sets), n_shared), 1)
    overlaps = np.zeros(
        (n_left or len(shingle_sets), len(shingle_sets) - n_left), np.int64
    )
    for start in range(0, n_shared, chunk_width):
        in_chunk = (columns >= start) & (columns < start + chunk_width)
        incidence = np.zeros((len(shingle_sets), chunk_width), np.float32)
        incidence[set_indices[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence[: len(overlaps)] @ incidence[n_left:].T).astype(np.int32)
    return overlaps
