import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chainkpi.llm import language, queries
from tests.llm.support import (
    make_corpus_df,
    make_df,
    generate_text,
    with_clashing_columns,
)

# Syllables for three synthetic languages.
SYLLABLES = {"aa": "ka lo mi ra te", "bb": "sch ung ber eit zu", "cc": "ни ко ва ле ст"}


def make_labelled_df(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string())


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_text(i, 40, SYLLABLES[lang]), lang)
        for i, lang in enumerate([*SYLLABLES] * 60)
    ]
    # Give held-out rows a sentinel label to detect leakage into the training set.
    rows = [
        (i, text, "leak" if zlib.crc32(str(i).encode()) % 3 == 1 else lang)
        for i, text, lang in rows
    ]
    rows += [
        (None, "kalo mira", "aa"),
        (None, None, "dd"),
        (None, "123", "dd"),
        (None, "unlabelled", None),
    ]
    return queries.fit_language_model(
        with_clashing_columns(make_labelled_df(spark, rows), "lot")
    )


@pytest.mark.parametrize("languages", [2, 3, 4, 5, 6, 9, 16, 17, 100])
def test_codewords_differ_in_at_least_half_of_their_bits(languages):
    codewords = language.build_codewords(languages)
    distances = (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(languages, 1)
    ]
    assert (
        distances.min() >= codewords.shape[1] / 2
        and (np.abs(codewords.sum(axis=0)) < languages).all()
    )


def test_decode_corrects_single_bit_errors_and_applies_bit_weights():
    codewords = language.build_codewords(4)
    uniform_model = language.LanguageModel(
        tuple("abcd"), codewords, np.zeros((1, 7)), np.full(codewords.shape, 1 / 7)
    )
    for index, codeword in enumerate(codewords):
        assert (
            uniform_model.decode(3.0 * codeword * (1 - 2 * np.eye(7)))[0] == index
        ).all()
    flipped_bits = np.flatnonzero(codewords[0] != codewords[1])[:2]
    tied_scores = 3.0 * codewords[:1]
    tied_scores[0, flipped_bits] *= -1
    assert uniform_model.decode(tied_scores)[2][0] == pytest.approx(0)
    bit_weights = uniform_model.trust.copy()
    bit_weights[0] = np.where(np.isin(np.arange(7), flipped_bits), 0.05, 0.18)
    nearest, _, margin = language.LanguageModel(
        uniform_model.languages, codewords, uniform_model.weights, bit_weights
    ).decode(tied_scores)
    assert nearest[0] == 0 and margin[0] > 0.1


def test_edge_case_rows(spark, model):
    assert model.languages == tuple(SYLLABLES)
    mixed_text = f"{generate_text(1, 20_000, SYLLABLES['aa'])} {generate_text(2, 200_000, SYLLABLES['bb'])}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ... 🙂"),
        (None, "НИКОВА ЛЕСТ"),
        (5, "kalomi"),
        (5, "kalomi"),
        (6, mixed_text),
    ]
    documents = with_clashing_columns(
        make_corpus_df(spark, [*rows, (7, "日本語")]), "score", "lang"
    )
    *actual, unseen_language_row = language.detect_language(documents, model).collect()
    assert [row.lang_pred for row in actual] == ["und"] * 3 + ["cc", "aa", "aa", "bb"]
    assert (
        [row.ambiguous for row in actual]
        == [row.score == 0 for row in actual]
        == [True] * 3 + [False] * 4
    )
    assert (
        actual[4] == actual[5]
        and unseen_language_row.ambiguous
        and unseen_language_row.lang == "mine"
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([(1, "kalo", "aa")], ("aa", 1))]
)
def test_fewer_than_two_training_languages(spark, rows, expected):
    model = language.fit(make_labelled_df(spark, rows))
    assert language.detect_language(
        make_corpus_df(spark, [(1, "text")]), model
    ).first()[2:] == (*expected, False)
    assert language.detect_language(make_corpus_df(spark, []), model).collect() == []


def test_query_accuracy_on_held_out_documents(spark, data_dir):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }
    actual = queries.document_languages(spark, data_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(true_labels) and all(
        0 <= row.score <= 1 for row in actual
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in actual
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in actual if row.held_out]
        )
        > 0.98
    )
    assert np.mean([row.ambiguous for row in actual]) < 0.01
