import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    make_toxic_text,
    make_text,
    replace_random_words,
    add_clashing_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = make_text("item", 30)
PASSAGE = make_text("passage", 60)
TEXTS = {
    **{
        i: make_toxic_text(i, 60) if i % 4 == 0 else make_text(i, 60)
        for i in range(200)
    },
    1000: make_toxic_text(1000, 80),
    1001: make_text(1, 60),
    1002: replace_random_words(make_text(2, 60), 0, 1),
    1003: f"first. {PASSAGE}",
    1004: f"second:{PASSAGE}",
    1005: PASSAGE[:150],
    1006: f"{make_text(1006, 50)} {ITEM.upper()}",
    1007: make_text("long", 50_000),
    1008: "",
    1009: None,
    None: make_text("no id", 20),
}
# The document IDs that each stage removes, in pipeline order.
REMOVED_IDS_BY_STAGE = [{*range(0, 200, 4), 1000}, {1001, 1002, 1004}, {1005}, {1006}]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("corpus")
    texts = TEXTS | {1010: f"{make_text(1010, 60)}:{PASSAGE}"}
    rows = [
        (i, text, None, ["a", "b", None][(i or 0) % 3], text and len(text) or 0)
        for i, text in texts.items()
    ]
    docs_df = spark.createDataFrame([*rows, rows[3]], DOCUMENTS_SCHEMA)
    dfs_by_name = {
        "documents": add_clashing_columns(
            docs_df, "score", "original", "component_id", "contaminated"
        ),
        "labels": spark.range(200).select(
            F.col("id").alias("doc_id"), F.expr("int(id % 4 = 0) AS toxic")
        ),
        "benchmark": spark.createDataFrame([(1, ITEM)], "item_id long, text string"),
    }
    for name, df in dfs_by_name.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def test_each_stage_removes_only_expected_documents(spark, tables, monkeypatch):
    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs_df, sf_dir):
            stage_inputs.append((docs_df.dtypes, docs_df.collect()))
            return stage(spark, docs_df, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    mix = corpus_pipeline.run(spark, tables).collect()

    for (input_dtypes, input_rows), (output_dtypes, output_rows), removed_ids in zip(
        stage_inputs, stage_inputs[1:], REMOVED_IDS_BY_STAGE
    ):
        assert output_dtypes == input_dtypes
        expected = (row for row in input_rows if row.doc_id not in {*removed_ids, 1010})
        assert sorted(expected, key=str) == sorted(
            (row for row in output_rows if row.doc_id != 1010), key=str
        )
    cleaned_by_id = {row.doc_id: row for row in stage_inputs[-1][1]}
    assert (cleaned_by_id[1010].text, cleaned_by_id[1010].n_chars) == (
        f"{make_text(1010, 60)}:",
        len(make_text(1010, 60)) + 1,
    )

    assert all(row[:-2] == cleaned_by_id[row.doc_id] for row in mix)
    word_counts = [
        sum(len((row.text or "").split()) for row in rows)
        for rows in (mix, stage_inputs[-1][1])
    ]
    assert 1.5 * word_counts[1] - 50_000 < word_counts[0] <= 1.5 * word_counts[1]


def test_empty_tables_produce_empty_mix(spark, tables, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
