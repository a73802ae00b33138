"""Pack tokenized documents into training sequences with best-two-fit bin packing (Friesen and Langston, 1991)."""

import math
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chainkpi.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    pack_bytes,
    pack_lists,
    concat_ranges,
    sliced_udf,
    make_struct_array,
    flatten_bytes,
)
from chainkpi.llm.bpe import Encoder

_CHUNK_SCHEMA = "piece int, start bigint, length bigint, ids binary"
_SEQUENCES_PER_SHARD = 1 << 32


def pack_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = 2_048,
    eos_id: int = 0,
    shard_pieces: int = 8_192,
) -> DataFrame:
    """Tokenize the documents and pack all their tokens into sequences of at most `capacity` tokens.

    Each document is encoded as its token ids followed by `eos_id`. Only documents longer than `capacity` are
    split: the first chunk holds the remainder and the rest are full. Returns one row per chunk: ``doc_id``, the
    chunk index ``piece``, its ``start`` in the document, ``length``, ``ids`` (little-endian unsigned 32-bit
    integers), ``sequence_id`` and its ``offset`` in that sequence. Other columns are dropped.

    Chunks are hash-partitioned into shards of up to roughly `shard_pieces`, each packed independently. This bounds
    task memory and distributes even a single huge document. The result does not depend on row order.

    A null or empty text is encoded as just `eos_id`. Every row is packed, even if its id is null or duplicated.
    """
    encoder = Encoder(documents.sparkSession, tokenizer)
    # Use the smallest dtype that fits the vocabulary to reduce the shuffle size.
    token_dtype = np.min_scalar_type(max(eos_id, *tokenizer.get_vocab().values()))

    def tokenize_and_chunk(texts: pa.Array) -> pa.ListArray:
        ids, offsets = encoder.ids(texts)
        return _split_into_chunks(
            np.insert(ids.astype(token_dtype), offsets[1:], eos_id),
            np.diff(offsets) + 1,
            capacity,
        )

    def pack_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_sequences = 0
        for chunks in _rebatch_shards(batches, 2 * shard_pieces):
            data, offsets = flatten_bytes(chunks["ids"])
            sequence_indices, chunk_offsets = _assign_to_sequences(
                chunks["length"].to_numpy(), capacity
            )
            packed_columns = {
                "ids": pack_bytes(
                    data.view(token_dtype).astype("<u4"),
                    offsets // token_dtype.itemsize,
                ),
                "sequence_id": chunks["shard"][0].as_py() * _SEQUENCES_PER_SHARD
                + n_sequences
                + sequence_indices,
                "offset": chunk_offsets,
            }
            n_sequences += int(sequence_indices.max()) + 1
            yield pa.record_batch(
                {name: chunks[name] for name in ("doc_id", "piece", "start", "length")}
                | packed_columns
            )

    # Every token covers at least one byte, which gives an upper bound on the chunk count without tokenizing.
    max_chunks = documents.agg(
        F.sum(F.coalesce(F.floor(F.octet_length("text") / capacity), F.lit(0)) + 1)
    ).first()[0]
    n_shards = math.ceil((max_chunks or 1) / shard_pieces)
    chunk_array = sliced_udf(tokenize_and_chunk, f"array<struct<{_CHUNK_SCHEMA}>>")(
        F.make_valid_utf8("text")
    )
    chunks = documents.select(
        F.col("doc_id").cast("bigint"), chunk_array.alias("pieces")
    )
    chunks = chunks.select("doc_id", F.inline("pieces")).withColumn(
        "lot", F.xxhash64("doc_id", "piece", "ids")
    )
    sharded = chunks.withColumn(
        "shard", F.pmod("lot", F.lit(n_shards)).cast("int")
    ).repartitionById(n_shards, "shard")
    schema = f"doc_id bigint, {_CHUNK_SCHEMA}, sequence_id bigint, offset bigint"
    return sharded.sortWithinPartitions("lot").mapInArrow(pack_shard, schema)


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Concatenate packed chunks into training rows: ``sequence_id``, ``ids``, and per-chunk ``doc_ids`` and ``lengths``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _split_into_chunks(
    ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.ListArray:
    chunk_counts = -(-doc_lengths // capacity)
    chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    ends = (
        np.repeat(doc_lengths - (chunk_counts - 1) * capacity, chunk_counts)
        + chunk_indices * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    token_bytes = pack_bytes(ids, lengths_to_offsets(ends - starts))
    chunks = make_struct_array(
        piece=chunk_indices.astype(np.int32),
        start=starts,
        length=ends - starts,
        ids=token_bytes,
    )
    return pack_lists(chunks, lengths_to_offsets(chunk_counts))


def _rebatch_shards(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield a shard as a single batch, splitting it only if heavily duplicated rows push it over `max_rows`."""
    pending = []
    for batch in batches:
        pending.append(batch)
        while sum(map(len, pending)) > max_rows:
            combined = pa.concat_batches(pending)
            yield combined[:max_rows]
            pending = [combined[max_rows:]]
    if pending:
        yield pa.concat_batches(pending)


def _assign_to_sequences(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's sequence index and its offset within that sequence."""
    bins = best_two_fit(lengths.tolist(), capacity)
    packed_order = np.concatenate(bins)
    bin_offsets = lengths_to_offsets([len(bin_items) for bin_items in bins])
    bin_indices = offsets_to_parent_indices(bin_offsets)
    token_offsets = lengths_to_offsets(lengths[packed_order])
    inverse_order = np.argsort(packed_order)
    return (
        bin_indices[inverse_order],
        (token_offsets[:-1] - token_offsets[bin_offsets[bin_indices]])[inverse_order],
    )


def best_two_fit(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into bins and return the item indices in each bin. Lengths must be between 1 and `capacity`.

    Each bin is filled greedily with the longest item that fits. If space remains, its smallest item is swapped
    for the best-fitting pair of unpacked items, provided that the swap leaves less unused space.
    """
    unpacked, bins = _UnpackedItems(lengths), []
    while unpacked.lengths:
        bin_items, free_space = [], capacity
        while length := unpacked.longest_within(free_space):
            bin_items.append(unpacked.take(length))
            free_space -= length
        min_length = lengths[bin_items[-1]]
        if (
            free_space
            and len(bin_items) > 1
            and sum(pair := unpacked.best_pair_within(free_space + min_length))
            > min_length
        ):
            unpacked.put(bin_items.pop(), min_length)
            bin_items += map(unpacked.take, pair)
        bins.append(bin_items)
    return bins


class _UnpackedItems:
    """Unpacked items indexed by length. Search cost depends on the number of distinct lengths, not the item count."""

    def __init__(self, lengths: Sequence[int]):
        self._items = defaultdict(list)
        self.lengths = []
        for item, length in enumerate(lengths):
            self.put(item, length)

    def put(self, item: int, length: int) -> None:
        if not self._items[length]:
            insort(self.lengths, length)
        self._items[length].append(item)

    def take(self, length: int) -> int:
        if len(self._items[length]) == 1:
            del self.lengths[bisect_left(self.lengths, length)]
        return self._items[length].pop()

    def longest_within(self, free_space: int) -> int | None:
        index = bisect_right(self.lengths, free_space)
        return self.lengths[index - 1] if index else None

    def best_pair_within(self, free_space: int) -> tuple[int, ...]:
        best = ()
        low = 0
        high = bisect_right(self.lengths, free_space) - 1
        while sum(best) < free_space and (
            low < high or low == high and len(self._items[self.lengths[low]]) > 1
        ):
            pair = self.lengths[high], self.lengths[low]
            if sum(pair) > free_space:
                high -= 1
            else:
                best, low = max(best, pair, key=sum), low + 1
        return best
