import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from chainkpi.session import materialize
from tests.llm.support import edited, make_df, generate_text, with_clashing_columns

PASSAGE = generate_text(1_000, 60)
CLEAN_DOCS = {i: generate_text(i, 200) for i in range(40)}
LOW_QUALITY_DOCS = {
    i: f"{generate_text(i, 3).upper()} $$$ " * 50 for i in range(40, 70)
}
DUPLICATE_DOCS = {
    100: CLEAN_DOCS[1],
    101: edited(CLEAN_DOCS[2], 1, 1),
    102: f"{generate_text(102, 140)} {PASSAGE}",
    103: f"{PASSAGE} {generate_text(103, 140)}",
    104: None,
    105: "12 34",
    None: generate_text(106, 200),
}


@pytest.fixture
def data_dir(tmp_path) -> str:
    labels = {
        "doc_id": [*CLEAN_DOCS, *LOW_QUALITY_DOCS],
        "quality": [1] * len(CLEAN_DOCS) + [0] * len(LOW_QUALITY_DOCS),
    }
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    return str(tmp_path)


def make_documents_df(spark, texts):
    rows = [(i, text, "aa" if i else None, None, len(text or "")) for i, text in texts]
    string_type = pa.string()
    return make_df(
        spark,
        rows,
        doc_id=pa.int64(),
        text=string_type,
        lang=string_type,
        source=string_type,
        n_chars=pa.int64(),
    )


def test_each_stage_cleans_documents_and_preserves_schema(spark, data_dir):
    texts = [
        *(CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS).items(),
        (3, CLEAN_DOCS[3]),
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, texts), "score", "ambiguous", "n_words", "id"
    )
    expected_dtypes = docs.dtypes
    expected_ids = [i for i, _ in texts]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [[104, 105], LOW_QUALITY_DOCS, [100, 101, 3], []]
    ):
        docs = materialize(stage(spark, docs, data_dir))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        rows = docs.collect()
        assert docs.dtypes == expected_dtypes and sorted(
            str(row.doc_id) for row in rows
        ) == sorted(map(str, expected_ids)), name
    text_by_id = {row.doc_id: row.text for row in rows}
    assert text_by_id == CLEAN_DOCS | {
        102: DUPLICATE_DOCS[102],
        103: generate_text(103, 140),
        None: DUPLICATE_DOCS[None],
    }
    assert all(
        row.n_chars == len(row.text) and row.score == row.given == "mine"
        for row in rows
    )
    assert {
        row.doc_id
        for row in corpus_pipeline.pack_sequences(spark, docs, data_dir).collect()
    } == set(text_by_id)


@pytest.mark.parametrize(
    ("texts", "expected"),
    [
        ({}, set()),
        (CLEAN_DOCS | LOW_QUALITY_DOCS | {100: CLEAN_DOCS[1]}, set(CLEAN_DOCS)),
    ],
)
def test_pipeline_end_to_end(spark, data_dir, texts, expected):
    make_documents_df(spark, texts.items()).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()
    } == expected
