"""Weighted MinHash document fingerprints by improved consistent weighted sampling (Ioffe, 2010), in pure Spark SQL.

A text is treated as a bag of terms weighted by term frequency. The probability that two texts match in a sample
equals their generalised Jaccard similarity: the sum of the minimum weights over the sum of the maximum weights.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainkpi.llm.columns import let

TERM_SEPARATORS = r"[^\p{L}\p{M}\p{N}]+"
DIGITS_PER_SAMPLE = 8

# The minimum draw is exponentially distributed, with the text's total weight as its rate. It exceeds this multiple
# of its mean in only one sample in 22,000, so draws that are guaranteed to be larger can be skipped.
_DRAW_CUTOFF = 10


def fingerprint(
    documents: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = 64
) -> DataFrame:
    """Return the `keys` and a ``fingerprint`` of each full text, with eight hex digits for each of the `samples`.

    Terms are lower-cased runs of letters and digits. Identical texts have the same fingerprint, as do all texts
    that are null, empty or have no terms. Rows are deduplicated on keys and text; keys may be null. Other columns
    are dropped. Only one row per document is shuffled, never its terms.
    """
    text = F.coalesce("text", F.lit(""))
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    words = F.array_remove(F.split(F.lower(text), TERM_SEPARATORS), "")
    term_bags = documents.select(
        *(F.col(key).alias(alias) for key, alias in zip(keys, key_aliases)),
        F.xxhash64(text).alias("content"),
        let(
            F.sort_array(F.transform(words, lambda word: F.xxhash64(word))),
            _weighted_terms,
        ).alias("terms"),
    )
    terms = term_bags.select(*key_aliases, "content", F.inline_outer("terms"))
    min_draws = [
        F.expr(f"min({_weighted_minhash_expr(sample)})").alias(f"draw_{sample}")
        for sample in range(samples)
    ]
    signatures = terms.groupBy(*key_aliases, "content").agg(*min_draws)
    hex_digits = F.transform(
        F.array(*signatures.columns[-samples:]),
        lambda draw: F.right(
            F.lpad(F.hex(F.xxhash64(draw)), 16, "0"), F.lit(DIGITS_PER_SAMPLE)
        ),
    )
    return signatures.select(*key_aliases, F.lower(F.array_join(hex_digits, ""))).toDF(
        *keys, "fingerprint"
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of samples in which two fingerprints match, or null if either is null."""
    starts = F.sequence(F.lit(1), F.length(left), F.lit(DIGITS_PER_SAMPLE))
    width = F.lit(DIGITS_PER_SAMPLE)
    matches = F.filter(
        starts,
        lambda start: F.substr(left, start, width) == F.substr(right, start, width),
    )
    return F.when(right.isNotNull(), F.array_size(matches) / F.array_size(starts))


def _weighted_terms(hashes: Column) -> Column:
    """Run-length encode the sorted `hashes` as ``term``, ``weight`` (its count) and ``bound`` (the draw cutoff)."""
    run_ends = F.transform(
        hashes, lambda term, i: F.when(~term.eqNullSafe(F.get(hashes, i + 1)), i + 1)
    )

    def encode_runs(ends: Column) -> Column:
        def build_term_struct(end: Column, i: Column) -> Column:
            weight = end - F.coalesce(F.get(ends, i - 1), F.lit(0))
            bound = _DRAW_CUTOFF / F.size(hashes)
            return F.struct(
                hashes[end - 1].alias("term"),
                weight.cast("double").alias("weight"),
                bound.alias("bound"),
            )

        return F.transform(ends, build_term_struct)

    return let(F.array_compact(run_ends), encode_runs)


def _weighted_minhash_expr(sample: int) -> str:
    """Build the SQL expression for a term's draw in one sample.

    The minimum draw is selected, and its value identifies both the term and its quantisation step.

    Hashing the term and the sample gives four uniform variates: u, v and two whose product is p. Then r = -ln(uv)
    and c = -ln(p) are Gamma(2, 1), and beta = ln(v) / ln(uv) is uniform. The step is floor(ln(weight) / r + beta),
    and the draw is c / exp(r * (step - beta + 1)), which equals c * u * (uv)^step.

    Logarithms are expensive, so they are skipped where possible: the step is 0 whenever u * weight < 1, c is at
    least 1 - p, and no draw is below c * uv / weight.
    """

    def uniform_expr(shift: int, bits: int) -> str:
        return f"(((shiftright(xxhash64(term ^ {sample}), {shift}) & {2**bits - 1}) + 0.5D) * {2**-bits}D)"

    u = uniform_expr(0, 24)
    v = uniform_expr(24, 20)
    p = f"({uniform_expr(44, 10)} * {uniform_expr(54, 10)})"
    step = f"floor(ln({v} / weight) / ln({u} * {v}))"
    return f"""IF({u} * weight < 1,
        IF((1 - {p}) * {u} < bound, -ln({p}) * {u}, NULL),
        IF((1 - {p}) * {u} * {v} < bound * weight, -ln({p}) * {u} * pow({u} * {v}, {step}), NULL))"""
