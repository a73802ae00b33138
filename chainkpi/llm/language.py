"""Language identification by error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and each bit is predicted by a binary logistic classifier over hashed byte n-grams.
The codeword with the lowest loss is selected, with each bit weighted by its accuracy for that language. This is
loss-weighted decoding (Escalera, Pujol and Radeva, 2008).
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainkpi.llm.batches import (
    pack_lists,
    sliced_udf,
    iter_slices,
    make_struct_array,
    flatten_bytes,
)
from chainkpi.llm.columns import nested_literal, with_struct_fields
from chainkpi.session import staging

UNDETERMINED = "und"
NGRAM_BYTES = (2, 3, 4)
HASH_BUCKET_BITS = 13

_FEATURE_BATCH_ROWS = 64
_DOCUMENTS_PER_SHARD = 400
# Data augmentation: train on each document's full text plus one excerpt of each of these lengths.
_EXCERPT_CHARACTERS = (12, 30, 90)
_L2_PENALTY = 1e-5
_GRADIENT_STEPS = 200
_LETTER_OR_SPACE = np.array(
    [byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class LanguageModel:
    """Parameters of the language classifier.

    `code` (codewords of -1 and 1) and `trust` (bit reliability weights) have one row per language, and `weights`
    has one row per n-gram bucket. All three have one column per bit.
    """

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        return extract_ngram_features(texts) @ self.weights

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each row's predicted language index, its probability, and the loss gap to the runner-up."""
        losses = sum(
            np.logaddexp(0, -sign * margins) @ (self.trust * (self.code == sign)).T
            for sign in (-1, 1)
        )
        gaps = np.sort(losses) - losses.min(axis=1, keepdims=True)
        # Two codewords differ in half of their bits, so twice the gap in mean loss is the mean log odds of those bits.
        return (
            losses.argmin(axis=1),
            1 / np.exp(-2 * gaps).sum(axis=1),
            gaps[:, 1:].min(axis=1, initial=np.inf),
        )


def fit(labelled: DataFrame, documents_per_language: int = 1_000) -> LanguageModel:
    """Train on ``text`` and ``lang``, using a hash-based sample of at most `documents_per_language` distinct texts.

    Rows with a null language or no letters are ignored. Shards of the sample are fitted in parallel and their
    weights averaged. If there are no usable rows, the model predicts undetermined for every text.
    """
    labelled = labelled.filter(F.col("lang").isNotNull())
    counts = dict(labelled.groupBy("lang").count().collect())
    with staging(labelled.sparkSession) as stage:
        sample = stage(_stratified_sample(labelled, counts, documents_per_language))
        sample_sizes = dict(sample.groupBy("lang").count().collect())
        languages = tuple(sorted(sample_sizes)) or (UNDETERMINED,)
        code = build_codewords(max(len(sample_sizes), 1))
        model = LanguageModel(
            languages,
            code,
            np.zeros((1 << HASH_BUCKET_BITS, code.shape[1])),
            np.ones(code.shape),
        )
        if len(languages) > 1:
            model = replace(
                model,
                weights=_fit_bit_classifiers(
                    sample,
                    model,
                    math.ceil(sum(sample_sizes.values()) / _DOCUMENTS_PER_SHARD),
                ),
            )
            model = replace(model, trust=_estimate_bit_reliability(sample, model))
        return model


def detect_language(
    documents: DataFrame, model: LanguageModel, min_loss_gap: float = 0.05
) -> DataFrame:
    """Add ``lang_pred`` for each full text, its ``score`` from 0 to 1, and an ``ambiguous`` flag.

    A text is ambiguous if the runner-up codeword is within `min_loss_gap` of the lowest loss, or if its score is
    below 0.5. Ties go to the language that sorts first. A text that is null or has no letters is ``und``, scores 0
    and is ambiguous. Only the text is read, row by row, so null and duplicate ids have no effect. No shuffle is needed.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))

    def predict(texts: pa.Array) -> pa.StructArray:
        local_model = LanguageModel(**broadcast_model.value)
        language_index, score, loss_gap = local_model.decode(local_model.margins(texts))
        has_letter = (
            pc.match_substring_regex(texts, r"\p{L}")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        language = pc.if_else(
            has_letter,
            pa.array(local_model.languages).take(language_index),
            UNDETERMINED,
        )
        ambiguous = ~has_letter | (loss_gap < min_loss_gap) | (score < 0.5)
        score = pc.if_else(pc.equal(language, UNDETERMINED), 0.0, np.round(score, 9))
        return make_struct_array(lang_pred=language, score=score, ambiguous=ambiguous)

    udf = sliced_udf(
        predict,
        "lang_pred string, score double, ambiguous boolean",
        _FEATURE_BATCH_ROWS,
    )
    return with_struct_fields(documents, udf(F.make_valid_utf8("text")))


def build_codewords(n_languages: int) -> np.ndarray:
    """Return one codeword of -1 and 1 per language: an exhaustive code for up to five, otherwise a Hadamard code."""
    if n_languages <= 5:
        bits = np.arange(1, 1 << (n_languages - 1)) >> np.arange(n_languages)[:, None]
    else:
        order = max(16, 1 << (n_languages - 1).bit_length())
        bits = np.bitwise_count(
            np.arange(1, order) & np.arange(order - n_languages, order)[:, None]
        )
    code = 1 - 2 * (bits & 1).astype(np.int8)
    return np.unique((code * code[0])[:, (code != code[0]).any(axis=0)], axis=1)


def extract_ngram_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's hashed n-gram frequencies, which form a unit vector.

    Text is lower-cased, and each run of non-letter ASCII characters is collapsed to a single space.
    """
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise("", pc.utf8_lower(texts).fill_null(""), "", " ")
    )
    data = _LETTER_OR_SPACE.take(data)
    is_extra_space = np.concatenate([[False], (data[1:] == 0x20) & (data[:-1] == 0x20)])
    is_extra_space[offsets[:-1]] = False
    offsets = offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets)
    byte_windows = np.ndarray(
        offsets[-1],
        "<u4",
        np.append(data[~is_extra_space], np.zeros(4, np.uint8)),
        strides=(1,),
    )
    byte_windows = byte_windows.copy()
    buckets = [
        ((byte_windows & np.uint32((1 << 8 * size) - 1)) * np.uint32(0x9E3779B1))
        >> (32 - HASH_BUCKET_BITS)
        for size in NGRAM_BYTES
    ]
    features = np.empty((len(texts), 1 << HASH_BUCKET_BITS), np.float32)
    for row, start, end in zip(features, offsets, offsets[1:]):
        ngrams = np.concatenate(
            [
                ids[start : max(start, end - size + 1)]
                for size, ids in zip(NGRAM_BYTES, buckets)
            ]
        )
        row[:] = np.bincount(ngrams, minlength=len(row))
        row /= max(len(ngrams), 1)
    return np.sqrt(features, out=features)


def _stratified_sample(
    labelled: DataFrame, counts: dict[str, int], size: int
) -> DataFrame:
    """Sample up to `size` distinct texts per language, pre-filtering by hash to avoid sorting all of its rows."""
    rates = nested_literal(
        {lang: (1.2 * size + 20) / count for lang, count in counts.items()},
        "map<string,double>",
    )
    sampling_key = F.xxhash64("doc_id", "text") / 2.0**64 + 0.5
    sampled = labelled.select(
        "lang", F.make_valid_utf8("text").alias("text"), sampling_key.alias("lot")
    )
    sampled = sampled.filter(
        (F.col("lot") < rates[F.col("lang")]) & F.col("text").rlike(r"\p{L}")
    )
    sampled = sampled.groupBy("lang", "text").agg(F.min("lot").alias("lot"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("lot", "text"))
    return sampled.select("lang", "text", rank.alias("place")).filter(
        F.col("place") <= size
    )


def _fit_bit_classifiers(
    sample: DataFrame, model: LanguageModel, n_shards: int
) -> np.ndarray:
    def fit_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("place", "ascending"), ("lang", "ascending")])
        texts = rows["text"].combine_chunks()
        text_variants = [
            texts,
            *(_extract_excerpts(texts, length) for length in _EXCERPT_CHARACTERS),
        ]
        features = np.empty(
            (len(text_variants) * len(texts), 1 << HASH_BUCKET_BITS), np.float32
        )
        offset = 0
        for batch in iter_slices(pa.concat_arrays(text_variants), _FEATURE_BATCH_ROWS):
            features[offset : (offset := offset + len(batch))] = extract_ngram_features(
                batch
            )
        targets = model.code[
            [model.languages.index(lang) for lang in rows["lang"].to_pylist()]
        ]
        weights = _fit_logistic_regression(
            features, np.tile(targets, (len(text_variants), 1))
        )
        return pa.table(
            [np.arange(len(weights)), *weights.T.astype(float)],
            ["bucket", *bit_columns],
        )

    bit_columns = [f"bit_{bit}" for bit in range(model.code.shape[1])]
    schema = ", ".join(["bucket bigint", *(f"{name} double" for name in bit_columns)])
    sharded = sample.withColumn("shard", F.col("place") % n_shards).repartitionById(
        n_shards, "shard"
    )
    averaged = (
        sharded.groupBy("shard")
        .applyInArrow(fit_shard, schema)
        .groupBy("bucket")
        .avg(*bit_columns)
    )
    return (
        np.column_stack(averaged.toArrow().sort_by("bucket").columns[1:])
        .astype(np.float32)
        .astype(float)
    )


def _extract_excerpts(texts: pa.Array, length: int) -> pa.Array:
    starts = np.random.default_rng(length).integers(
        np.maximum(pc.utf8_length(texts).to_numpy() - length, 0) + 1
    )
    return pa.array(
        [text.as_py()[start : start + length] for text, start in zip(texts, starts)],
        texts.type,
    )


def _fit_logistic_regression(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit L2-regularised logistic regression for all bits at once, using Nesterov accelerated gradient descent.

    The weights are always a linear combination of the examples. There are fewer examples than buckets, so the
    updates are applied to the dual coefficients.
    """
    gram = features @ features.T
    step_size = 4 / float(gram.sum(axis=1).max())
    dual_coef = lookahead = np.zeros(targets.shape, np.float32)
    for iteration in range(_GRADIENT_STEPS):
        residuals = targets * (1 - np.tanh(targets * (gram @ lookahead) / 2)) / 2
        next_coef = lookahead + step_size * (
            residuals - _L2_PENALTY * len(targets) * lookahead
        )
        dual_coef, lookahead = next_coef, next_coef + iteration / (iteration + 3) * (
            next_coef - dual_coef
        )
    return features.T @ dual_coef


def _estimate_bit_reliability(sample: DataFrame, model: LanguageModel) -> np.ndarray:
    """Estimate each bit's accuracy per language on new short excerpts, normalising each row to sum to 1."""

    def predict_signs(texts: pa.Array) -> pa.ListArray:
        signs = np.sign(
            model.margins(_extract_excerpts(texts, 2 * _EXCERPT_CHARACTERS[0]))
        )
        return pack_lists(signs.ravel(), np.arange(0, signs.size + 1, signs.shape[1]))

    signs = sample.select(
        "lang",
        sliced_udf(predict_signs, "array<double>", _FEATURE_BATCH_ROWS)("text").alias(
            "sides"
        ),
    )
    means = signs.groupBy("lang").agg(
        F.array(*(F.avg(F.col("sides")[bit]) for bit in range(model.code.shape[1])))
    )
    means_by_language = dict(means.collect())
    accuracy = np.maximum(
        (
            1
            + model.code
            * np.array([means_by_language[lang] for lang in model.languages])
        )
        / 2,
        0.01,
    )
    return accuracy / accuracy.sum(axis=1, keepdims=True)
