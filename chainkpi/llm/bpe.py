"""Byte-level BPE encoding and decoding, with token offsets.

The `tokenizers` library applies the merges. It operates on characters, so its vocabulary maps each of the 256
byte values to a printable character. Decoding inverts that mapping and concatenates the token bytes before
decoding them as UTF-8, because a character may span several tokens.
"""

import base64
import os
from collections.abc import Iterable, Iterator
from itertools import batched, chain, count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from chainkpi.llm.batches import (
    lengths_to_offsets,
    pack_bytes,
    pack_lists,
    sliced_udf,
    make_struct_array,
    flatten_bytes,
    flatten_lists,
)
from chainkpi.llm.columns import with_struct_fields
from chainkpi.llm.words import hash_spans

_REMEMBERED_WORDS = 1 << 20
# Each entry (a word and its ids) fills one CPU cache line. Words that do not fit are rare and are not cached.
_REMEMBERED = np.dtype(
    [("word", "u1", 22), ("bytes", "u1"), ("tokens", "u1"), ("ids", "<i4", 10)]
)
_WORDS_PER_CALL = 256
# These words are a single match of the pre-tokenizer regex, so they can skip that slow step before merging.
_SINGLE_MATCH = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+\z"
# The UTF-8 encoding of every whitespace character starts with one of these bytes.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def bytes_to_unicode() -> list[str]:
    """Return the character for each byte. Printable Latin-1 bytes map to themselves, the rest to U+0100 onwards."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    unused_code_points = count(0x100)
    return [
        chr(byte if byte in printable else next(unused_code_points))
        for byte in range(256)
    ]


def load_tokenizer(path: str | Path) -> Tokenizer:
    """Load a byte-level tokenizer with the GPT-2 split pattern from a JSON file or a ``.tiktoken`` rank file.

    Special token strings are encoded as ordinary text, so documents cannot inject special tokens.
    """
    tokenizer = (
        _load_tiktoken_ranks(Path(path))
        if str(path).endswith(".tiktoken")
        else Tokenizer.from_file(str(path))
    )
    pre_tokenizer = tokenizer.pre_tokenizer
    is_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    if not is_byte_level or tokenizer.normalizer is not None:
        raise ValueError(f"{path} is not a lossless byte-level tokenizer")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _load_tiktoken_ranks(path: Path) -> Tokenizer:
    """Build a tokenizer from a tiktoken rank file.

    Rank files do not list merges. Any two tokens merge if their concatenation is a token, lowest rank first.
    """
    byte_to_char = bytes_to_unicode()
    ranks = {
        "".join(byte_to_char[byte] for byte in base64.b64decode(token)): int(rank)
        for token, rank in map(
            bytes.split, filter(None, path.read_bytes().splitlines())
        )
    }
    merges = [
        (token[:i], token[i:])
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


def build_token_bytes_table(tokenizer: Tokenizer) -> pa.BinaryArray:
    """Build a lookup table from token id to token bytes, with null for unassigned ids."""
    char_to_byte = {char: byte for byte, char in enumerate(bytes_to_unicode())}
    base_vocab = tokenizer.get_vocab(with_added_tokens=False)
    id_to_bytes = {
        token_id: bytes(map(char_to_byte.get, token))
        for token, token_id in base_vocab.items()
    }
    id_to_bytes |= {
        token_id: token.content.encode()
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return pa.array(map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary())


class Encoder:
    """Encodes Arrow string arrays on the executors.

    The vocabulary is broadcast once to each Python worker, and each worker keeps a bounded cache of encoded words.
    """

    def __init__(self, spark: SparkSession, tokenizer: Tokenizer):
        token_lengths = (
            pc.binary_length(build_token_bytes_table(tokenizer)).fill_null(0).to_numpy()
        )
        broadcast = spark.sparkContext.broadcast
        self._model = broadcast(tokenizer.model)
        self._widths = broadcast(token_lengths)
        self._remembered = broadcast([])

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and the offsets that delimit each text."""
        data, offsets = flatten_bytes(texts)
        boundaries = _find_word_boundaries(data, offsets)
        words = pack_bytes(data, boundaries).dictionary_encode()
        packed, packed_offsets = flatten_bytes(
            self._recall(words.dictionary).take(words.indices)
        )
        return (
            packed.view("<i4"),
            packed_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def character_spans(
        self, texts: pa.Array, ids: np.ndarray, offsets: np.ndarray
    ) -> pa.StructArray:
        """Return each token's character span within its text, including partially covered characters."""
        data, text_offsets = flatten_bytes(texts)
        char_counts = lengths_to_offsets((data & 0xC0) != 0x80)
        token_offsets = lengths_to_offsets(self._widths.value[ids])
        text_starts = np.repeat(char_counts[text_offsets[:-1]], np.diff(offsets))
        starts = char_counts[token_offsets[:-1] + 1] - 1 - text_starts
        ends = char_counts[token_offsets[1:]] - text_starts
        return make_struct_array(
            start=starts.astype(np.int32), end=ends.astype(np.int32)
        )

    def _recall(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Return the packed ids of `words` via a direct-mapped cache. A hash collision evicts the older entry."""
        if not self._remembered.value:
            self._remembered.value.append(np.zeros(_REMEMBERED_WORDS, _REMEMBERED))
        (cache,), (data, offsets) = self._remembered.value, flatten_bytes(words)
        slots = (hash_spans(data, offsets[:-1], offsets[1:]) % len(cache)).astype(
            np.int64
        )
        cached = cache.take(slots)
        entries = np.zeros(len(words), _REMEMBERED)
        fits = _fill_table(entries["word"], entries["bytes"], data, offsets)
        is_miss = (
            ~fits
            | (cached["bytes"] != entries["bytes"])
            | (cached["word"] != entries["word"]).any(axis=1)
        )

        new_ids = self._encode(words.filter(is_miss))
        entries = entries[is_miss]
        is_cacheable = fits[is_miss] & _fill_table(
            entries["ids"], entries["tokens"], *_unpack_ids(new_ids)
        )
        cache.put(slots[is_miss][is_cacheable], entries[is_cacheable])
        cached_ids = cached["ids"][
            np.arange(cached["ids"].shape[1]) < cached["tokens"][:, None]
        ]
        return pc.replace_with_mask(
            pack_bytes(cached_ids, lengths_to_offsets(cached["tokens"])),
            is_miss,
            new_ids,
        )

    def _encode(self, words: pa.BinaryArray) -> pa.BinaryArray:
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        is_single = pc.match_substring_regex(
            words.cast(pa.string()), _SINGLE_MATCH
        ).to_numpy(zero_copy_only=False)
        order = np.argsort(~is_single, kind="stable")
        words = words.take(order)
        num_single = np.count_nonzero(is_single)
        ids = np.fromiter(
            chain(
                self._merge(words[:num_single]),
                self._split_and_merge(words[num_single:]),
            ),
            "<i4",
        )
        encoded = pack_bytes(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._widths.value[ids]), flatten_bytes(words)[1]
            ),
        )
        return encoded.take(np.argsort(order))

    def _merge(self, words: pa.BinaryArray) -> Iterator[int]:
        data, offsets = flatten_bytes(words)
        characters = (
            np.insert(np.array(bytes_to_unicode())[data], offsets[1:], " ")
            .tobytes()
            .decode("utf-32")
        )
        bounds = [*(offsets + np.arange(len(offsets)))[:-1:_WORDS_PER_CALL], None]
        chunks = [characters[start:end] for start, end in pairwise(bounds)]
        return self._run(
            pre_tokenizers.CharDelimiterSplit(" "), chunks, is_pretokenized=False
        )

    def _split_and_merge(self, words: pa.BinaryArray) -> Iterator[int]:
        chunks = map(
            list,
            batched(
                words.cast(pa.string()).to_numpy(zero_copy_only=False), _WORDS_PER_CALL
            ),
        )
        return self._run(
            pre_tokenizers.ByteLevel(add_prefix_space=False),
            chunks,
            is_pretokenized=True,
        )

    def _run(
        self,
        pre_tokenizer: pre_tokenizers.PreTokenizer,
        chunks: Iterable,
        is_pretokenized: bool,
    ) -> Iterator[int]:
        tokenizer = Tokenizer(self._model.value)
        tokenizer.pre_tokenizer = pre_tokenizer
        encodings = (
            tokenizer.encode_batch_fast(
                [chunk], is_pretokenized, add_special_tokens=False
            )
            for chunk in chunks
        )
        return chain.from_iterable(encoding.ids for (encoding,) in encodings)


def _fill_table(
    table: np.ndarray, lengths: np.ndarray, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Copy each run of `values` that fits into its row of `table` and set `lengths`. Returns a mask of those runs."""
    fits = np.diff(offsets) <= table.shape[1]
    lengths[:] = np.diff(offsets) * fits
    table[np.arange(table.shape[1]) < lengths[:, None]] = values[
        np.repeat(fits, np.diff(offsets))
    ]
    return fits


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where the pre-tokenizer always splits, so each segment can be encoded independently.

    Boundaries fall before a word's leading space, and between an ASCII letter and a following ASCII non-letter.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    space_indices = np.flatnonzero(data[:-1] == 0x20)
    is_boundary[space_indices[~_MAY_START_SPACE[data[space_indices + 1]]]] = (
        is_boundary[offsets]
    ) = True
    return np.flatnonzero(is_boundary)


class Decoder:
    """Decodes Arrow arrays of token ids, in list or packed binary form, on the executors."""

    def __init__(self, spark: SparkSession, tokenizer: Tokenizer):
        self._tokens = spark.sparkContext.broadcast(build_token_bytes_table(tokenizer))

    def joined_bytes(self, sequences: pa.Array) -> pa.BinaryArray:
        ids, offsets = _unpack_ids(sequences)
        tokens = self._tokens.value.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens.value)))
        )
        is_invalid = sequences.is_null().to_numpy(zero_copy_only=False)
        is_invalid[
            np.searchsorted(offsets, np.flatnonzero(tokens.is_null()), "right") - 1
        ] = True
        data, token_offsets = flatten_bytes(tokens)
        return pc.if_else(is_invalid, None, pack_bytes(data, token_offsets[offsets]))


def encode(
    documents_df: DataFrame,
    tokenizer: Tokenizer,
    with_offsets: bool = True,
    packed: bool = False,
    and_back: bool = False,
) -> DataFrame:
    """Tokenise each text without truncation, adding ``ids`` and token ``offsets`` (``start``, ``end``) in code points.

    The ids are an array or, if `packed`, a cheaper binary value of little-endian 32-bit integers. When a character
    spans several tokens, each token's offsets cover it. `and_back` also adds ``decoded_bytes`` for round-trip
    validation; calling `decode` afterwards would need a second Python worker in every task.

    Null or empty text produces no tokens, and invalid UTF-8 is replaced with U+FFFD. Rows are encoded
    independently, so duplicates are preserved. No shuffle is required.
    """
    encoder = Encoder(documents_df.sparkSession, tokenizer)
    decoder = Decoder(documents_df.sparkSession, tokenizer) if and_back else None
    pack, ids_type = (pack_bytes, "binary") if packed else (pack_lists, "array<int>")

    def encode_batch(texts: pa.Array) -> pa.StructArray:
        ids, offsets = encoder.ids(texts)
        fields = {"ids": pack(ids, offsets)}
        if with_offsets:
            fields["offsets"] = pack_lists(
                encoder.character_spans(texts, ids, offsets), offsets
            )
        if and_back:
            fields["decoded_bytes"] = decoder.joined_bytes(fields["ids"])
        return make_struct_array(**fields)

    extra_ddl = (
        ", offsets array<struct<start:int,end:int>>" * with_offsets
        + ", decoded_bytes binary" * and_back
    )
    return with_struct_fields(
        documents_df,
        sliced_udf(encode_batch, f"ids {ids_type}{extra_ddl}")(
            F.make_valid_utf8("text")
        ),
    )


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``ids``, in array or packed form, adding the exact ``decoded_bytes`` and the UTF-8 ``decoded_text``.

    If a sequence starts or ends mid-character, the text contains U+FFFD and the bytes keep the partial character.
    A null sequence, or one with a null or unknown id, decodes to null. An empty sequence decodes to an empty string.
    """
    decode_udf = sliced_udf(Decoder(df.sparkSession, tokenizer).joined_bytes, "binary")
    decoded_df = df.withColumn("decoded_bytes", decode_udf("ids"))
    return decoded_df.withColumn(
        "decoded_text", F.make_valid_utf8(F.col("decoded_bytes").cast("string"))
    )


def _unpack_ids(sequences: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if pa.types.is_list(sequences.type):
        ids, offsets = flatten_lists(sequences)
        return ids.fill_null(-1).to_numpy(), offsets
    data, offsets = flatten_bytes(sequences)
    return data.view("<i4"), offsets // 4
