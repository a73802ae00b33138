import re
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chainkpi.llm import licenses, queries
from chainkpi.llm.license_rules import RULES, phrase_rule
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    get_executed_plan,
    with_clashing_columns,
)

# Synthetic license notices based on common wording, mapped to their expected labels.
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2+"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "Distributed under the GNU General Public License v3.0 or later": ["gpl-3+"],
    "See the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "See the GNU General Public License for more details.": ["gpl"],
    "Photo: CC BY-NC-SA 4.0; text: CC BY 4.0": ["cc-by", "cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-nc-nd/4.0/": ["cc-by-nc-nd"],
    "Creative Commons Attribution-NonCommercial-ShareAlike": ["cc-by-nc-sa"],
    "This file is NOT licensed under the MIT license. All rights reserved.": [
        "all-rights-reserved"
    ],
    "Tous droits réservés.": ["all-rights-reserved"],
    "Sie kam mit einer Lizenz, and an Apache helicopter flew over the commons.": [],
    "Submit licenses by Friday": [],
}


def tokenize(text):
    lowered = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_license_detections(text, rules):
    """Detect licenses by brute force: apply every rule without the keyword prefilter and compare matches pairwise."""
    normalized = f" {' '.join(tokenize(text))} "
    matches = sorted(
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()) - 1,
            rule_index,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized)
    )
    outermost = [
        d
        for d in matches
        if not any(
            e[0] <= d[0] and d[1] <= e[1] and (e[:2] != d[:2] or e < d) for e in matches
        )
    ]
    unsuppressed = [
        d
        for d in outermost
        if not any(e[0] <= d[1] and d[0] <= e[1] and e[2] < d[2] for e in outermost)
    ]
    return [(*detection, detection not in unsuppressed) for detection in matches]


def detections(row):
    return [
        (match.first_word, match.last_word, match.rule, match.suppressed)
        for match in row.detections
    ]


def test_assigns_most_specific_label(spark):
    result_df = licenses.detect_licenses(make_corpus_df(spark, enumerate(NOTICES)))
    assert {row.text: row.labels for row in result_df.collect()} == NOTICES
    assert not re.search("Python|Exchange", get_executed_plan(result_df))


def test_keyword_prefilter_and_suppression_match_brute_force(spark):
    texts = []

    @settings(
        max_examples=5,
        derandomize=True,
        database=None,
        deadline=None,
        suppress_health_check=list(HealthCheck),
    )
    @given(st.tuples(*(st.from_regex(rule.pattern, fullmatch=True) for rule in RULES)))
    def collect_examples(examples):
        assert all(
            set(rule.keywords) & set(example.split())
            for rule, example in zip(RULES, examples)
        )
        texts.extend(" ".join(examples[start::20]) for start in range(20))

    collect_examples()
    assert len(RULES) > 250
    for row in licenses.detect_licenses(
        make_corpus_df(spark, enumerate(texts))
    ).collect():
        assert detections(row) == reference_license_detections(row.text, RULES)


def test_containment_takes_precedence_over_rule_priority(spark):
    rules = [
        phrase_rule(phrase, phrase, phrase[0])
        for phrase in ("b", "c d", "a b c", "d e", "c d")
    ]
    actual = licenses.detect_licenses(
        make_corpus_df(spark, enumerate(["a b c", "a b c d", "c d e", "b d e"])), rules
    ).collect()
    assert [row.labels for row in actual] == [["a b c"], ["c d"], ["c d"], ["b", "d e"]]
    assert all(
        detections(row) == reference_license_detections(row.text, rules)
        for row in actual
    )


def test_edge_case_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "CC0"), (9, "wtfpl"), (9, "wtfpl")]
    actual = licenses.detect_licenses(
        with_clashing_columns(make_corpus_df(spark, rows), "labels", "detections")
    ).collect()
    expected = [(doc_id, len(tokenize(text)), "mine") for doc_id, text in rows]
    assert [(row.doc_id, row.n_words, row.fields) for row in actual] == expected
    assert [row.score for row in actual] == [0] * len(EDGE_CASE_TEXTS) + [0.8] * 3
    assert licenses.detect_licenses(make_corpus_df(spark, [])).collect() == []


def test_report_counts_every_base_phrase_occurrence(spark, small_data_dir, tmp_path):
    texts = pq.read_table(f"{small_data_dir}/documents.parquet")["text"].to_pylist()
    texts += [*EDGE_CASE_TEXTS, *NOTICES, "cc_by\nNC " * 20_000]
    texts += ["under the mİt license, écc by nc, apache license version 20"]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    report = queries.license_report(spark, str(tmp_path)).collect()
    assert len(report) == len(texts)
    for row in report:
        words = tokenize(texts[row.doc_id])
        label_by_position = {
            start: rule.label
            for rule in queries.BASE_PHRASE_RULES
            for start in range(len(words))
            if words[start : start + rule.pattern.count(" ") + 1]
            == rule.pattern.split()
        }
        span = min(label_by_position, default=None), max(
            label_by_position, default=None
        )
        assert row[1:6] == (
            len(words),
            len(label_by_position),
            *span,
            ",".join(sorted(set(label_by_position.values()))),
        )
        assert set(label_by_position.values()) <= set(row.labels.split(",")) and bool(
            row.labels
        ) == (0 < row.score <= 1)
