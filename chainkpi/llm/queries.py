"""Predefined jobs, each applying one operator to a full table in `data_dir`."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chainkpi.llm import (
    bpe,
    embeddings,
    fingerprints,
    language,
    licenses,
    minhash,
    packing,
    passages,
    quality,
    warc,
)
from chainkpi.llm.license_rules import RULES, phrase_rule
from chainkpi.llm.tables import read_table
from chainkpi.session import create_scratch_dir

# The license report counts every match of these phrases, even those suppressed by another detection.
BASE_PHRASE_RULES = (
    phrase_rule("mit", "under the mit license", "mit"),
    phrase_rule("apache-2", "apache license version 2", "apache"),
    phrase_rule("cc-by-nc", "cc by nc", "nc"),
)


def load_named_tokenizer(name: str, tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the tokenizer file `name` from `tokenizer_dir`, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.load_tokenizer(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    tokenizer = load_named_tokenizer("byte_bpe_50k.tiktoken", tokenizer_dir)
    documents = read_table(spark, data_dir, "documents")
    return bpe.encode(
        documents, tokenizer, with_offsets=False, packed=True, and_back=True
    ).select(
        "doc_id",
        F.expr("length(ids) DIV 4 AS n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, in a scratch directory by default, and read the records back."""
    archive_dir = archive_dir or create_scratch_dir(spark, "warc")
    warc.write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archive(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, and return each piece's position and checksum."""
    tokenizer = load_named_tokenizer("byte_bpe_50k.json", tokenizer_dir)
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer)
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to `fold` out of `num_folds` deterministic folds. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def fit_quality_model(documents: DataFrame, labels: DataFrame) -> quality.RuleEnsemble:
    """Train the quality model, holding out the labels in the first of five folds."""
    return quality.fit(documents, labels.filter(~in_fold(0, 5)))


def fit_language_model(documents: DataFrame) -> language.LanguageModel:
    """Train the language identification model, holding out the documents in the second of three folds."""
    return language.fit(documents.filter(~in_fold(1, 3)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, and flag whether its label was held out from training."""
    documents = read_table(spark, data_dir, "documents")
    scored = quality.score(
        documents, fit_quality_model(documents, read_table(spark, data_dir, "labels"))
    )
    return scored.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, and flag whether it was held out from training."""
    documents = read_table(spark, data_dir, "documents")
    predictions = language.detect_language(documents, fit_language_model(documents))
    return predictions.select(
        "doc_id", in_fold(1, 3).alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and report the removed spans."""
    return passages.remove_duplicate_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively cluster documents whose word bigram similarity is at least 0.8."""
    return minhash.near_duplicates(
        read_table(spark, data_dir, "documents"), minhash.MinHashConfig(shingle_words=2)
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively cluster embeddings with the same label and a cosine similarity of at least 0.93."""
    return embeddings.find_near_duplicates(read_table(spark, data_dir, "embeddings"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint of each document for estimating pairwise similarity."""
    return fingerprints.fingerprint(read_table(spark, data_dir, "documents"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document and the positions of `BASE_PHRASE_RULES` matches."""
    rules = (*RULES, *BASE_PHRASE_RULES)
    scanned = licenses.detect_licenses(read_table(spark, data_dir, "documents"), rules)
    base_detections = F.filter(
        "detections", lambda detection: detection["rule"] >= len(RULES)
    )
    reported_detections = F.filter(
        "detections",
        lambda detection: (detection["rule"] >= len(RULES)) | ~detection["suppressed"],
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("bigint").alias("n_base"),
        F.array_min(base_detections["first_word"]).cast("bigint").alias("first_word"),
        F.array_max(base_detections["first_word"]).cast("bigint").alias("last_word"),
        F.array_join(licenses.distinct_labels(base_detections), ",").alias(
            "base_labels"
        ),
        F.array_join(licenses.distinct_labels(reported_detections), ",").alias(
            "labels"
        ),
        licenses.max_confidence(reported_detections).alias("score"),
    )
