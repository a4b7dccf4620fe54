from collections import Counter

import corpus_pipeline
from tests.helpers import run_sql, collect_sorted_tuples, write_table
from tests.llm.helpers import read_table_by_key
from tickwright.llm.corpus import DOCUMENTS, LABELS, read_corpus
from tickwright.llm.queries_sql import NEAR_DUPLICATE_CLASSES


def test_each_stage_produces_expected_output(spark, sample, tmp_path):
    docs = read_table_by_key(sample, "documents", "doc_id")
    labels = read_table_by_key(sample, "labels", "doc_id")
    non_alpha_docs = [{"doc_id": -1}, {"doc_id": -2, "text": "12 + 30 = 42"}]
    write_table(tmp_path, DOCUMENTS, [*docs.values(), *non_alpha_docs, docs[1]])
    df = read_corpus(spark, str(tmp_path), DOCUMENTS).selectExpr(
        "*", "1 AS score", "2 AS rate"
    )
    columns, ids_by_stage = df.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert df.columns == columns
        stage(spark, df, sample).write.parquet(
            output_dir := f"{tmp_path}/{name}/documents.parquet"
        )
        df = spark.read.parquet(output_dir)
        ids_by_stage.append(
            Counter(doc_id for (doc_id,) in collect_sorted_tuples(df, "doc_id"))
        )
    lang_filtered, quality_filtered, deduped, mixed, encoded = ids_by_stage

    assert min(lang_filtered) == 0 and len(lang_filtered) > 0.99 * len(docs)
    misclassified = [
        key
        for key, label in labels.items()
        if (key in quality_filtered) != label["quality"]
    ]
    assert len(misclassified) < 0.01 * len(labels)
    clusters = run_sql(NEAR_DUPLICATE_CLASSES, f"{tmp_path}/quality_classifier")
    assert deduped == Counter(set(clusters["class_id"].to_pylist())) and len(
        deduped
    ) < len(quality_filtered)
    assert set(mixed) < set(deduped) and 1 < max(mixed.values()) <= 3
    assert encoded == mixed and df.filter("NOT round_trips OR n_tokens = 0").isEmpty()


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_table(tmp_path, DOCUMENTS, [])
    write_table(tmp_path, LABELS, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
