"""Deduplicate passages across documents using a sparse word-level suffix array.

A window is `min_words` consecutive words. Its minimizer, the short n-gram in it with the smallest hash, is at
the same offset in every copy of the window (Roberts et al., 2004). So only suffixes that start at a minimizer
are indexed (about one in twenty), and only if that n-gram occurs more than once.

Sorting these suffixes and comparing neighbours gives the length of each match to the right. Sorting the reversed
preceding words gives its length to the left. Two windows are equal if the match covers them in both directions.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainkpi.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    pack_bytes,
    pack_lists,
    concat_ranges,
    run_offsets,
    sliced_udf,
    make_struct_array,
    flatten_bytes,
    flatten_lists,
    rebatch_by_group,
)
from chainkpi.llm.columns import (
    unique_column_name,
    null_to_max_long,
    with_struct_fields,
)
from chainkpi.llm.words import RollingHash, WordSpans, mix64, split_words
from chainkpi.operators.joins import salted_join
from chainkpi.session import materialize, staging

_ANCHORS_SCHEMA = "array<struct<seed:bigint,start:int,lead:int,windows:int>>"
_SUFFIXES_SCHEMA = (
    "array<struct<seed:bigint,blocks:int,start:int,lead:int,words:binary>>"
)
_MATCHES_SCHEMA = (
    "owner bigint, version int, key bigint, start int, windows int, status tinyint"
)
_DEDUP_RESULT_SCHEMA = (
    "text string, n_words bigint, repeated_words bigint, removed_words bigint, "
    "passages array<struct<first_word:bigint,words:bigint,removed:boolean>>"
)
_UNIQUE, _FIRST, _LATER = range(3)


@dataclass(frozen=True)
class PassageSearchConfig:
    """Settings for finding duplicate passages of at least `min_words` words. The other settings only affect performance.

    Minimizers are n-grams of `seed_words` words. Suffixes that share one are sorted in blocks of about `block_size`.
    """

    min_words: int = 50
    seed_words: int = 10
    block_size: int = 400

    def __post_init__(self):
        if not 0 < self.seed_words <= self.min_words:
            raise ValueError("seed_words must be between 1 and min_words")


def remove_duplicate_passages(
    documents: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove from ``text`` every passage of at least `min_words` words that also occurs in a document with a smaller id.

    Text is split into words on ASCII whitespace, and words are compared case-sensitively by hash. Each removed
    word's trailing whitespace is also removed; everything else is preserved, including repeats within a single
    document. Adds ``n_words``, ``repeated_words`` (words in passages shared with another document),
    ``removed_words``, and the shared ``passages`` as structs of ``first_word``, ``words`` and a ``removed`` flag.

    A null text stays null and has no words. Rows with the same id and text are treated as one document and all get
    the same result. Null ids sort last, and different texts with the same id are ordered by hash.
    """
    version_col = unique_column_name(documents, "version")
    items_col = unique_column_name(documents, "found")
    rows = documents.withColumn(version_col, F.hash("text"))
    owner = null_to_max_long(rows["doc_id"])

    def attach_items(items: DataFrame, item: Column, how: str) -> DataFrame:
        """Collect `items` into one array per document and join it to that document's rows."""
        items_by_doc = items.groupBy("owner", "version").agg(
            F.collect_set(item).alias("items")
        )
        joined = rows.join(
            items_by_doc,
            [
                owner == items_by_doc["owner"],
                rows[version_col] == items_by_doc["version"],
            ],
            how,
        )
        return joined.select(rows["*"], items_by_doc["items"].alias(items_col))

    key_columns = owner.alias("owner"), rows[version_col].alias("version")
    texts = rows.select(*key_columns, "text")
    with_anchors = attach_items(
        _find_repeated_anchors(texts, search),
        F.struct("start", "lead", "windows", "blocks"),
        "inner",
    )
    distinct_docs = with_anchors.select(
        *key_columns, F.struct("text", items_col).alias("anchored")
    ).dropDuplicates(["owner", "version"])
    suffixes = distinct_docs.withColumn(
        "suffixes",
        sliced_udf(partial(_extract_suffixes, search), _SUFFIXES_SCHEMA)("anchored"),
    )
    matches = _find_matches(
        suffixes.select("owner", "version", F.inline("suffixes")), search
    )
    with_matches = attach_items(matches, F.struct("start", "windows", "status"), "left")
    return with_struct_fields(
        with_matches,
        sliced_udf(partial(_remove_matched_passages, search), _DEDUP_RESULT_SCHEMA)(
            F.struct("text", items_col)
        ),
    ).drop(version_col, items_col)


def _find_repeated_anchors(texts: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return the anchors whose minimizer occurs more than once, with the number of ``blocks`` for its suffixes."""
    with staging(texts.sparkSession) as stage:
        anchors = texts.select(
            "owner",
            "version",
            sliced_udf(partial(_compute_anchors, search), _ANCHORS_SCHEMA)(
                "text"
            ).alias("all"),
        )
        anchors = stage(anchors.select("owner", "version", F.inline("all")))
        repeated_seeds = anchors.groupBy("seed").count().filter("count > 1")
        repeated_seeds = stage(
            repeated_seeds.select(
                "seed",
                F.ceil(F.col("count") / search.block_size).cast("int").alias("blocks"),
            )
        )
        return materialize(
            salted_join(
                anchors, repeated_seeds, ["seed"], "inner", ["owner", "start"], stage
            ).drop("seed")
        )


def _window_starts(words: WordSpans, window_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and document index of each window of `window_size` words."""
    counts = np.maximum(np.diff(words.offsets) - window_size + 1, 0)
    return concat_ranges(words.offsets[:-1], counts), offsets_to_parent_indices(
        lengths_to_offsets(counts)
    )


def _compute_anchors(search: PassageSearchConfig, texts: pa.Array) -> pa.ListArray:
    """Return one anchor per run of ``windows`` sharing a minimizer, located ``lead`` words after the run's ``start``."""
    words = split_words(texts)
    hasher = RollingHash(words.hashes)
    positions = np.arange(len(words.hashes) - search.seed_words + 1)
    seeds = hasher.hash(positions, search.seed_words)
    rolling_min = (seeds >> 32 << 32) | positions.astype(np.uint64)
    width = 1
    while (stride := min(width, search.min_words - search.seed_words + 1 - width)) > 0:
        rolling_min = np.minimum(rolling_min[:-stride], rolling_min[stride:])
        width = width + stride
    starts, doc_indices = _window_starts(words, search.min_words)
    minimizers = rolling_min[starts].astype(np.uint32)
    runs = run_offsets(minimizers)
    starts = starts[runs[:-1]]
    doc_indices = doc_indices[runs[:-1]]
    minimizers = minimizers[runs[:-1]]
    window_counts = np.diff(runs)
    # Deduplicate anchors by content within each document; repetitive text would otherwise have one at almost every word.
    dedup_keys = hasher.hash(
        starts, window_counts + search.min_words - 1
    ) + doc_indices.astype(np.uint64)
    unique_indices = np.sort(np.unique(dedup_keys, return_index=True)[1])
    anchors = make_struct_array(
        seed=seeds[minimizers].view(np.int64),
        start=(starts - words.offsets[doc_indices]).astype(np.int32),
        lead=(minimizers - starts).astype(np.int32),
        windows=window_counts.astype(np.int32),
    )
    return pack_lists(
        anchors.take(unique_indices),
        np.searchsorted(doc_indices[unique_indices], np.arange(len(texts) + 1)),
    )


def _extract_suffixes(
    search: PassageSearchConfig, rows: pa.StructArray
) -> pa.ListArray:
    """Return each anchor with the hashes of the words that its windows cover."""
    words = split_words(rows.field(0))
    anchors, offsets = flatten_lists(rows.field(1))
    start, lead, window_counts, blocks = (
        field.to_numpy() for field in anchors.flatten()
    )
    span_starts = words.offsets[offsets_to_parent_indices(offsets)] + start
    lengths = window_counts + search.min_words - 1
    suffixes = make_struct_array(
        seed=RollingHash(words.hashes)
        .hash(span_starts + lead, search.seed_words)
        .view(np.int64),
        blocks=blocks,
        start=start,
        lead=lead,
        words=pack_bytes(
            words.hashes[concat_ranges(span_starts, lengths)].astype(np.uint32),
            lengths_to_offsets(lengths),
        ),
    )
    return pack_lists(suffixes, offsets)


def _find_matches(suffixes: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return runs of ``windows`` from ``start`` shared with another document; ``status`` marks first or later copies.

    When an n-gram's suffixes span several blocks, each block emits the first occurrence of each window, and these
    are compared in a second shuffle keyed by window hash. That limits skew to one row per block for each window,
    no matter how many documents contain it.
    """

    def match_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _match_windows_in_blocks(search, rows, offsets)
            for rows, offsets in rebatch_by_group(batches, ["seed", "block"])
        )

    suffixes = suffixes.withColumn(
        "block", F.expr("pmod(hash(owner, version, start), blocks)")
    )
    partitioned = suffixes.repartition("seed", "block").sortWithinPartitions(
        "seed", "block", "owner", "version"
    )
    window_spec = Window.partitionBy("key").orderBy("owner", "version")
    doc_hash = F.xxhash64("owner", "version")
    cross_block_status = F.when(F.rank().over(window_spec) > 1, _LATER).when(
        F.lead(doc_hash).over(window_spec) != doc_hash, _FIRST
    )
    matches = partitioned.mapInArrow(match_partition, _MATCHES_SCHEMA).withColumn(
        "status", F.greatest("status", cross_block_status)
    )
    return matches.filter(F.col("status") != _UNIQUE)


def _match_windows_in_blocks(
    search: PassageSearchConfig, rows: pa.RecordBatch, offsets: np.ndarray
) -> pa.RecordBatch:
    """Find duplicate windows within each block. Blocks must be complete, with their suffixes sorted by document."""
    data, span_offsets = flatten_bytes(rows["words"])
    words = data.view(np.uint32)
    span_offsets = span_offsets // 4
    owner, version, start, lead = (
        rows[name].to_numpy() for name in ("owner", "version", "start", "lead")
    )
    anchors = span_offsets[:-1] + lead
    max_lead = search.min_words - search.seed_words
    suffix_lengths = span_offsets[1:] - anchors
    blocks = offsets_to_parent_indices(offsets)
    doc_indices = offsets_to_parent_indices(run_offsets(owner, version))
    forward = _SortedSuffixes(
        blocks, words, anchors, suffix_lengths, np.arange(search.min_words)
    )
    backward = _SortedSuffixes(blocks, words, anchors, lead, -1 - np.arange(max_lead))

    # Column c represents the window that starts `max_lead - c` words before the anchor.
    status = np.zeros((len(rows), max_lead + 2), np.int8)
    is_first_in_block = np.zeros(status.shape, bool)
    for column, left_length in enumerate(range(max_lead, -1, -1)):
        row_indices = np.flatnonzero(
            (lead >= left_length) & (suffix_lengths >= search.min_words - left_length)
        )
        class_ids = forward.classes(search.min_words - left_length, row_indices) * len(
            rows
        ) + backward.classes(left_length, row_indices)
        class_ids, row_indices = np.divmod(
            np.sort(class_ids * len(rows) + row_indices), len(rows)
        )
        runs = run_offsets(class_ids)
        first_doc, last_doc = (
            np.repeat(doc_indices[row_indices[boundary]], np.diff(runs))
            for boundary in (runs[:-1], runs[1:] - 1)
        )
        status[row_indices, column] = np.select(
            [doc_indices[row_indices] != first_doc, last_doc != first_doc],
            [_LATER, _FIRST],
        )
        is_first_in_block[row_indices[runs[:-1]], column] = True

    is_first_in_block[rows["blocks"].to_numpy() == 1] = False
    is_unresolved = is_first_in_block.ravel()
    status = status.ravel()
    runs = run_offsets(status, np.cumsum(is_unresolved) * is_unresolved)
    should_emit = is_unresolved[runs[:-1]] | (status[runs[:-1]] != _UNIQUE)
    cells = runs[:-1][should_emit]
    window_counts = np.diff(runs)[should_emit]
    suffix_indices, column = np.divmod(cells, max_lead + 2)
    positions = anchors[suffix_indices] - max_lead + column
    starts = (start[suffix_indices] + positions - span_offsets[suffix_indices]).astype(
        np.int32
    )
    # Windows already resolved within their block get a unique key, so they match nothing in the cross-block step.
    keys = mix64(
        mix64(owner[suffix_indices].view(np.uint64))
        + version[suffix_indices].view(np.uint32)
    ) + starts.view(np.uint32)
    keys[is_unresolved[cells]] = RollingHash(mix64(words.astype(np.uint64))).hash(
        positions[is_unresolved[cells]], search.min_words
    )
    columns = (
        owner[suffix_indices],
        version[suffix_indices],
        keys.view(np.int64),
        starts,
        window_counts.astype(np.int32),
        status[cells],
    )
    return pa.record_batch(
        list(columns), [field.split()[0] for field in _MATCHES_SCHEMA.split(", ")]
    )


class _SortedSuffixes:
    """Per-block suffix array and longest common prefix (LCP) array, over the words at `relative_offsets` from each anchor."""

    def __init__(
        self,
        blocks: np.ndarray,
        words: np.ndarray,
        anchors: np.ndarray,
        lengths: np.ndarray,
        relative_offsets: np.ndarray,
    ):
        sort_keys = np.empty((len(anchors), len(relative_offsets) + 1), np.uint32)
        sort_keys[:, 0] = blocks
        sort_keys[:, 1:] = words.take(
            anchors[:, None] + relative_offsets, mode="clip"
        ) * (np.arange(len(relative_offsets)) < lengths[:, None])
        order = np.argsort(sort_keys.view(f"S{sort_keys[0].nbytes}").ravel())
        sort_keys = sort_keys[order]
        self._places = np.argsort(order)
        self._common = np.append(
            len(relative_offsets),
            np.logical_and.accumulate(sort_keys[1:] == sort_keys[:-1], axis=1).sum(
                axis=1
            )
            - 1,
        )

    def classes(self, prefix_length: int, suffix_indices: np.ndarray) -> np.ndarray:
        """Return an equivalence class id per suffix, shared within a block when the first `prefix_length` words match."""
        return np.cumsum(self._common < prefix_length)[self._places[suffix_indices]]


def _remove_matched_passages(
    search: PassageSearchConfig, rows: pa.StructArray
) -> pa.StructArray:
    texts = rows.field(0)
    words, (data, offsets) = split_words(texts), flatten_bytes(texts)
    status = _word_status(words, rows.field(1), search.min_words)
    doc_indices = offsets_to_parent_indices(words.offsets)
    runs = run_offsets(status, doc_indices)
    is_repeated = status[runs[:-1]] != _UNIQUE
    starts = runs[:-1][is_repeated]
    ends = runs[1:][is_repeated]
    passage_docs = doc_indices[starts]
    is_removed = status[starts] == _LATER

    removed_starts = words.starts[starts[is_removed]]
    removed_lengths = (
        np.minimum(np.append(words.starts, len(data))[ends], offsets[passage_docs + 1])[
            is_removed
        ]
        - removed_starts
    )
    cleaned_offsets = offsets - lengths_to_offsets(
        np.bincount(passage_docs[is_removed], removed_lengths, len(texts)).astype(
            np.int64
        )
    )
    cleaned_texts = pack_bytes(
        np.delete(data, concat_ranges(removed_starts, removed_lengths)), cleaned_offsets
    ).view(pa.string())
    passages = make_struct_array(
        first_word=starts - words.offsets[passage_docs],
        words=ends - starts,
        removed=is_removed,
    )
    return make_struct_array(
        text=pc.if_else(texts.is_valid(), cleaned_texts, None),
        n_words=np.diff(words.offsets),
        repeated_words=np.bincount(passage_docs, ends - starts, len(texts)).astype(
            np.int64
        ),
        removed_words=np.bincount(
            passage_docs, (ends - starts) * is_removed, len(texts)
        ).astype(np.int64),
        passages=pack_lists(
            passages, np.searchsorted(passage_docs, np.arange(len(texts) + 1))
        ),
    )


def _word_status(
    words: WordSpans, matches: pa.ListArray, window_size: int
) -> np.ndarray:
    """Return the highest status of any window covering each word. Identical windows in a document share a status."""
    matches, offsets = flatten_lists(matches)
    start, window_counts, status = (field.to_numpy() for field in matches.flatten())
    window_status = np.zeros(len(words.hashes), np.int8)
    window_status[
        concat_ranges(
            words.offsets[offsets_to_parent_indices(offsets)] + start, window_counts
        )
    ] = np.repeat(status, window_counts)
    starts, doc_indices = _window_starts(words, window_size)
    has_matches = np.diff(offsets)[doc_indices] > 0
    starts = starts[has_matches]
    doc_indices = doc_indices[has_matches].astype(np.uint64)
    class_ids = (
        pa.array(RollingHash(words.hashes).hash(starts, window_size) + doc_indices)
        .dictionary_encode()
        .indices.to_numpy()
    )
    result = np.zeros(len(words.hashes), np.int8)
    for level in (_FIRST, _LATER):
        meets_level = np.zeros(len(class_ids), bool)
        meets_level[class_ids[window_status[starts] >= level]] = True
        coverage_deltas = np.zeros(len(result) + 1, np.int32)
        coverage_deltas[starts[meets_level[class_ids]]] += 1
        coverage_deltas[starts[meets_level[class_ids]] + window_size] -= 1
        result[np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0] = level
    return result
