import corpus_pipeline
from pricepanel.sources.storage import save_table
from tests.llm.corpora import (
    assert_passed_through,
    make_documents,
    id_sort_key,
    edge_case_rows,
    make_text,
)

LEAKED_TEXT = make_text("benchmark item", 30)


def write_data_folder(spark, path, rows):
    make_documents(spark, rows).write.parquet(str(path / "documents.parquet"))
    benchmark_items = spark.createDataFrame(
        [(1, LEAKED_TEXT)], "item_id long, text string"
    )
    benchmark_items.write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def test_each_stage_removes_only_targeted_documents(spark, tmp_path):
    original = make_text("original", 2000)
    rows = [
        (1, original),
        (2, "too short"),
        (3, original),
        (4, f"{original} more"),
        (5, f"{make_text(5, 60)} {LEAKED_TEXT}"),
        (6, f"{make_text(6, 60)}\n{original}"),
    ]
    data_dir = write_data_folder(spark, tmp_path, rows + edge_case_rows())
    docs = input_docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_ids_by_stage = [[1, 3, 4, 5, 6], [1, 4, 5, 6], [1, 5, 6], [1, 6]]
    edge_case_ids = [905, 907, 907, 908, 908, None]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_ids_by_stage):
        docs = save_table(stage(spark, docs, data_dir), f"{data_dir}/{name}")
        if stage is corpus_pipeline.apply_near_dedup:
            edge_case_ids.remove(907)
        assert sorted((r.doc_id for r in docs.collect()), key=id_sort_key) == [
            -5,
            *expected,
            *edge_case_ids,
        ]
        assert_passed_through(docs, input_docs)
    assert docs.filter("doc_id = 6").first().text == make_text(6, 60)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert packed.filter("piece = 0").count() == docs.count()


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    packed = corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, []))
    assert packed.collect() == [] and {"doc_id", "ids", "sequence_id"} <= set(
        packed.columns
    )
