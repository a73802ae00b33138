"""Detect license statements with ordered signature rules, in pure Spark SQL and without a shuffle.

Text is tokenized into words: runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
A rule's pattern is evaluated only on texts that contain one of its keywords. When detections overlap, those
contained in another are suppressed first; among the rest, the earliest rule takes precedence.
"""

from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainkpi.llm.columns import nested_literal, let, with_struct_fields
from chainkpi.llm.license_rules import RULES, Rule

WORD_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_RULES_SCHEMA = "array<struct<rule:int,label:string,confidence:double,keywords:array<string>,pattern:string>>"
_OPENS, _CLOSES = "<", ">"


def detect_licenses(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan the full text of each document and add ``n_words``, ``detections``, ``labels`` and ``score``.

    Each detection has ``first_word`` and ``last_word`` (zero-based), its ``rule`` index, that rule's ``label``
    and ``confidence``, and a ``suppressed`` flag. ``labels`` holds the sorted distinct labels of the unsuppressed
    detections, and ``score`` is their maximum confidence, or 0. A rule without a label only suppresses others.

    A null or empty text has no words and no detections. Rows are processed independently using only the text, so
    null and duplicate ids have no effect. Runtime is linear in text length, regardless of the number of detections.
    """
    keywords = nested_literal(
        sorted({keyword for rule in rules for keyword in rule.keywords}),
        "array<string>",
    )
    rule_rows = [
        rule._asdict() | {"rule": index, "pattern": f" ({rule.pattern})(?= )"}
        for index, rule in enumerate(rules)
    ]

    def detect(words: Column) -> Column:
        def apply_candidate_rules(matched_keywords: Column) -> Column:
            candidate_rules = F.filter(
                nested_literal(rule_rows, _RULES_SCHEMA),
                lambda rule: F.arrays_overlap(rule["keywords"], matched_keywords),
            )
            return F.when(
                F.size(matched_keywords) > 0,
                let(_match_rules(words, candidate_rules), _suppress_overlaps),
            ).otherwise(F.array())

        detections = let(F.array_intersect(words, keywords), apply_candidate_rules)
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            detections.alias("detections"),
        )

    scanned = with_struct_fields(
        documents, let(_tokenize(F.coalesce("text", F.lit(""))), detect)
    )
    unsuppressed = F.filter("detections", lambda detection: ~detection["suppressed"])
    return scanned.withColumns(
        {"labels": distinct_labels(unsuppressed), "score": max_confidence(unsuppressed)}
    )


def distinct_labels(detections: Column) -> Column:
    return F.sort_array(F.array_distinct(F.array_compact(detections["label"])))


def max_confidence(detections: Column) -> Column:
    labelled = F.filter(detections, lambda detection: detection["label"].isNotNull())
    return F.coalesce(F.array_max(labelled["confidence"]), F.lit(0.0))


def _tokenize(text: Column) -> Column:
    is_ascii = F.octet_length(text) == F.length(text)
    # `lower` is much faster than `translate`, but it would also lowercase non-ASCII letters.
    lowercased = F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
    return F.array_remove(F.split(lowercased, WORD_SEPARATORS), "")


def _match_rules(words: Column, rules: Column) -> Column:
    """Return all matches of `rules`, sorted by first word. Matches are wrapped in markers to find their word indices."""

    def extract_spans(rule: Column, marked_words: Column) -> Column:
        first_indices = F.array_compact(
            F.transform(
                marked_words,
                lambda word, index: F.when(word.startswith(_OPENS), index - 1),
            )
        )
        last_indices = F.array_compact(
            F.transform(
                marked_words,
                lambda word, index: F.when(word.endswith(_CLOSES), index - 1),
            )
        )
        fields = [rule[name].alias(name) for name in ("rule", "label", "confidence")]
        return F.zip_with(
            first_indices,
            last_indices,
            lambda first, last: F.struct(
                first.alias("first_word"), last.alias("last_word"), *fields
            ),
        )

    def find_matches(text: Column) -> Column:
        def match_rule(rule: Column) -> Column:
            marked_text = F.regexp_replace(
                text, rule["pattern"], F.lit(f" {_OPENS}$1{_CLOSES}")
            )
            return let(
                F.split(marked_text, " "),
                lambda marked_words: extract_spans(rule, marked_words),
            )

        return F.flatten(
            F.transform(
                F.filter(rules, lambda rule: F.rlike(text, rule["pattern"])), match_rule
            )
        )

    return F.sort_array(
        let(F.concat(F.lit(" "), F.concat_ws(" ", words), F.lit(" ")), find_matches)
    )


def _suppress_overlaps(detections: Column) -> Column:
    """Suppress the sorted `detections` contained in another, then those overlapping an earlier rule's detection."""

    def contains(outer: Column, inner: Column) -> Column:
        before = inner["first_word"] - outer["first_word"]
        after = outer["last_word"] - inner["last_word"]
        return (
            (before >= 0)
            & (after >= 0)
            & ((before + after > 0) | (outer["rule"] < inner["rule"]))
        )

    def takes_precedence(other: Column, detection: Column) -> Column:
        overlaps = (other["first_word"] <= detection["last_word"]) & (
            detection["first_word"] <= other["last_word"]
        )
        return overlaps & ~other["suppressed"] & (other["rule"] < detection["rule"])

    def suppress_within_radius(radius: Column) -> Column:
        def suppress(
            candidates: Column, suppresses: Callable[[Column, Column], Column]
        ) -> Column:
            def update_flag(detection: Column, index: Column) -> Column:
                neighbours = F.slice(
                    candidates, F.greatest(index - radius, F.lit(0)) + 1, 2 * radius + 1
                )
                is_suppressed = F.exists(
                    neighbours, lambda other: suppresses(other, detection)
                )
                return detection.withField(
                    "suppressed", detection["suppressed"] | is_suppressed
                )

            return F.transform(candidates, update_flag)

        unsuppressed = F.transform(
            detections,
            lambda detection: detection.withField("suppressed", F.lit(False)),
        )
        return let(
            let(unsuppressed, lambda candidates: suppress(candidates, contains)),
            lambda candidates: suppress(candidates, takes_precedence),
        )

    # Each rule starts at most one detection per word, which bounds the array distance between overlapping detections.
    max_length = F.array_max(
        F.transform(
            detections,
            lambda detection: detection["last_word"] - detection["first_word"] + 1,
        )
    )
    return let(
        max_length * F.size(F.array_distinct(detections["rule"])),
        suppress_within_radius,
    )
