import pyarrow as pa
import pytest

import corpus_pipeline
from echoless.llm.scratch import store
from tests.llm.corpora import create_documents_df, generate_text

FIELDS = [("lang", pa.string()), ("source", pa.string()), ("n_chars", pa.int64())]
BENCHMARK_ITEM = generate_text("item", 40)
TEXTS = {
    1: generate_text("original", 200),
    2: generate_text("original", 200),
    3: generate_text("original", 200) + " and more",
    4: f"{generate_text('leak', 100)} {BENCHMARK_ITEM}",
    # The email address is synthetic test data.
    5: f"{generate_text('private', 100, 'hard')} jo@example.com",
    6: generate_text("long", 30_000),
    7: None,
    8: "",
    9: "12345 67890",
    None: generate_text("nameless", 80),
}
LANGUAGES = {1: "soft", 5: "hard", 6: "soft", 7: "soft"}
ROWS = [
    (doc_id, text, LANGUAGES.get(doc_id), None, None) for doc_id, text in TEXTS.items()
]


def tables(spark, data_dir, rows):
    create_documents_df(spark, rows, FIELDS).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_df = spark.createDataFrame(
        [(0, BENCHMARK_ITEM), (1, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_handles_edge_case_rows_and_column_name_collisions(spark, tmp_path):
    data_dir = tables(spark, tmp_path, [])
    df = create_documents_df(spark, ROWS + ROWS[4:5], FIELDS)
    results = {
        name: store(stage(spark, df, data_dir))
        for name, stage in corpus_pipeline.STAGES
    }
    packed_df = results.pop("packing")
    assert all(
        tuple(result_df.columns) == corpus_pipeline.DOCUMENT_COLUMNS
        for result_df in results.values()
    )
    assert {
        name: sorted(row.doc_id or 0 for row in result_df.collect())
        for name, result_df in results.items()
    } == {
        "language_id": [0, 1, 2, 3, 4, 5, 5, 6],
        "near_duplicates": [0, 1, 4, 5, 6, 7, 9],
        "decontamination": [0, 1, 2, 3, 5, 5, 6, 7, 8, 9],
        "pii": [0, 1, 2, 3, 4, 5, 5, 6, 7, 8, 9],
    }
    for row in results["pii"].collect():
        assert row.text == (
            TEXTS[row.doc_id] and TEXTS[row.doc_id].replace("jo@example.com", "[EMAIL]")
        )
        assert row.n_chars == (None if row.text is None else len(row.text))
    assert packed_df.filter("start = 0").count() == len(ROWS) + 1


@pytest.mark.parametrize(
    ("rows", "survivors"), [(ROWS + ROWS, {1, 5, 6, None}), ([], set())]
)
def test_pipeline_packs_documents_that_pass_all_stages(
    spark, tmp_path, rows, survivors
):
    pieces = corpus_pipeline.run(spark, tables(spark, tmp_path, rows)).collect()
    token_counts = {piece.doc_id: piece.doc_tokens for piece in pieces}
    assert set(token_counts) == survivors and sum(
        piece.length for piece in pieces
    ) == sum(token_counts.values())
