"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the input table directory.
All stages but the last preserve their input columns. Every stage returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainkpi.llm import language, minhash, packing, passages, quality
from chainkpi.llm.queries import (
    fit_language_model,
    fit_quality_model,
    load_named_tokenizer,
)
from chainkpi.llm.tables import read_table
from chainkpi.session import build_session, materialize, staging


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has an ambiguous language.

    The model is trained on the documents' ``lang`` column. Without any labels, every text containing a letter is kept.
    """
    predictions = language.detect_language(
        _nest_columns(docs), fit_language_model(docs)
    )
    return _unnest_columns(predictions.filter("NOT ambiguous"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that rules trained on the ``labels`` table classify as low quality. Without labels, keep all."""
    scored = quality.score(
        _nest_columns(docs),
        fit_quality_model(docs, read_table(spark, sf_dir, "labels")),
    )
    return _unnest_columns(scored.filter("predicted = 1"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with Jaccard similarity >= 0.8 on five-word shingles, keeping the lowest ID per cluster."""
    return minhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of 50+ words from all but their first document, and drop documents this empties."""
    deduped = passages.remove_duplicate_passages(_nest_columns(docs)).filter(
        "removed_words = 0 OR removed_words < n_words"
    )
    if "n_chars" in docs.columns:
        n_chars = F.expr("IF(removed_words > 0, length(text), given.n_chars)")
        deduped = deduped.withColumn(
            "given", F.col("given").withField("n_chars", n_chars)
        )
    return _unnest_columns(deduped)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its chunks with their checksums and positions in 2,048-token sequences."""
    return packing.pack_documents(
        docs, load_named_tokenizer("byte_bpe_50k.json")
    ).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_identified_languages),
    ("quality", keep_good_quality),
    ("minhash_dedup", drop_near_duplicates),
    ("suffix_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the ``documents`` table, materializing each intermediate result as Parquet."""
    *initial_filters, last_filter, pack = (transform for _, transform in STAGES)
    docs = read_table(spark, sf_dir, "documents")
    with staging(spark) as stage:
        for transform in initial_filters:
            docs = stage(transform(spark, docs, sf_dir))
        docs = materialize(last_filter(spark, docs, sf_dir))
    return pack(spark, docs, sf_dir)


def _nest_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct so that columns added by an operator cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("given")
    )


def _unnest_columns(df: DataFrame) -> DataFrame:
    """Restore the columns nested by `_nest_columns`, using the current value of ``text``."""
    return df.select(
        F.col("given").withField("text", F.col("text")).alias("given")
    ).select("given.*")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn the table of documents into packed training sequences."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a folder that does not exist yet")
    arguments = parser.parse_args()
    packing.assemble_sequences(run(build_session(), arguments.data_dir)).write.parquet(
        arguments.output
    )
