"""Tests for the language and quality classifiers: held-out accuracy and edge-case inputs."""

import zlib
from statistics import mean

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_same_rows, collect_by_key
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    evaluate_expression,
    read_table_by_key,
    table,
)
from tickwright.llm.corpus import DOCUMENTS, LABELS, read_corpus
from tickwright.llm.language_id import fit_language_model, predict_language
from tickwright.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    quality_score,
)
from tickwright.llm.queries import language_predictions, quality_scores
from tickwright.llm.random_indexing import CONTEXT_DIM, POOLED_DIM, learn_word_vectors
from tickwright.llm.sampling import bounded_sample


def get_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def concat_texts(data_dir: str, lang: str, quality: int) -> str:
    docs = read_table_by_key(data_dir, "documents", "doc_id")
    labels = read_table_by_key(data_dir, "labels", "doc_id")
    matching_docs = [
        docs[key] for key, label in labels.items() if label["quality"] == quality
    ]
    return "\n".join(row["text"] for row in matching_docs if row["lang"] == lang)


def test_language_accuracy_on_held_out_documents(spark, sample):
    docs = read_table_by_key(sample, "documents", "doc_id")
    actual = collect_by_key(language_predictions(spark, sample), "doc_id")
    assert {k: row.held_out for k, row in actual.items()} == {
        k: get_fold(k, 3) == 1 for k in docs
    }
    assert (
        mean(r.lang_pred == docs[k]["lang"] for k, r in actual.items() if r.held_out)
        > 0.98
    )
    assert all(0.25 <= row.score <= 1 for row in actual.values())


def test_quality_accuracy_on_held_out_documents(spark, sample):
    actual = collect_by_key(quality_scores(spark, sample), "doc_id")
    assert all(row.held_out == (get_fold(key, 5) == 0) for key, row in actual.items())
    assert all(
        0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in actual.values()
    )
    labels = read_table_by_key(sample, "labels", "doc_id")
    for quality in (0, 1):
        rows = [actual[k] for k, label in labels.items() if label["quality"] == quality]
        assert mean(row.predicted == quality for row in rows if row.held_out) > 0.9


def test_held_out_labels_do_not_leak_into_predictions(spark, small_data, tmp_path):
    docs = read_table_by_key(small_data, "documents", "doc_id")
    labels = read_table_by_key(small_data, "labels", "doc_id")
    relabelled_tables = {
        "documents": [
            r | {"lang": "xx"} if get_fold(k, 3) == 1 else r for k, r in docs.items()
        ],
        "labels": [
            r | {"quality": 0} if get_fold(k, 5) == 0 else r for k, r in labels.items()
        ],
    }
    for name, rows in relabelled_tables.items():
        schema = pq.read_schema(f"{small_data}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows[::-1], schema), tmp_path / f"{name}.parquet"
        )
    for query in (language_predictions, quality_scores):
        assert_same_rows(query(spark, str(tmp_path)), query(spark, small_data))


def test_language_prediction_uses_full_text_and_requires_a_letter(
    spark, sample, tiny_batches
):
    prediction = predict_language(
        "text", fit_language_model(read_corpus(spark, sample, DOCUMENTS))
    )
    long_text = (
        concat_texts(sample, "en", 1)[:20_000] + concat_texts(sample, "fr", 1) * 25
    )
    mixed_text = " ".join(
        concat_texts(sample, lang, 1)[:3000] for lang in ("de", "es", "fr")
    )
    actual = evaluate_expression(
        spark, [long_text, mixed_text, *EDGE_CASE_TEXTS * 2], prediction
    )
    assert actual[0].lang == "fr"
    assert actual[1].score < 0.5 and actual[1].certainty > 0.9
    for text, (lang, score, certainty) in zip(EDGE_CASE_TEXTS * 2, actual[2:]):
        has_letter = any(char.isalpha() for char in text or "")
        assert (lang != "und") == (score > 0) == (certainty > 0) == has_letter


def test_quality_score_uses_full_text(spark, sample, tiny_batches):
    docs_df, labels_df = (
        read_corpus(spark, sample, name) for name in (DOCUMENTS, LABELS)
    )
    score = quality_score("text", fit_quality_model(docs_df, labels_df))
    good_text = concat_texts(sample, "en", 1)
    poor_text = concat_texts(sample, "en", 0)
    actual = evaluate_expression(
        spark, [good_text, good_text[:5000] + poor_text * 30, *EDGE_CASE_TEXTS], score
    )
    assert actual[0] > 0.7 and actual[1] < 0.3
    assert actual[2:6] == pytest.approx([actual[2]] * 4) and all(
        0 <= value <= 1 for value in actual
    )


@pytest.mark.parametrize(
    "taught, expected", [([], ("und", 0, 0)), ([(1, "abc", "xx")] * 2, ("xx", 1, 1))]
)
def test_language_model_handles_minimal_training_data(spark, taught, expected):
    invalid_rows = [
        (None, "abc", "yy"),
        (2, None, "yy"),
        (3, "123", "yy"),
        (4, "abc", None),
    ]
    ddl = "doc_id bigint, text string, lang string, id int, bytes int"
    train_df = table(spark, ddl, [(*row, 1, 2) for row in taught + invalid_rows])
    prediction = predict_language("text", fit_language_model(train_df))
    assert evaluate_expression(spark, ["words"], prediction) == [expected]
    assert evaluate_expression(spark, [], prediction) == []


def test_quality_model_handles_minimal_training_data(spark):
    ddl = "doc_id bigint, text string, quality int, label int"
    train_df = table(
        spark,
        ddl,
        [(1, None, 1, 1), (1, None, 1, 1), (2, "abc", 1, 1), (None, "", 1, 1)],
    )
    invalid_labels = [(2, None), (2, 7), (None, 1), (9, 1)]

    def fit_and_score(labels: list[tuple]) -> list[float]:
        model = fit_quality_model(
            train_df, table(spark, "doc_id bigint, quality int", labels)
        )
        return evaluate_expression(spark, [None, "abc"], quality_score("text", model))

    assert fit_and_score(invalid_labels) == [0.5, 0.5]
    assert fit_and_score([*invalid_labels, (1, 1), (1, 0)])[0] < 0.1


def test_noisy_labels_increase_calibration_temperature():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(2300, POOLED_DIM))
    labels = ((features[:, 0] > 0) ^ (rng.random(len(features)) < 0.2)).astype(int)
    model = QualityModel(None, rng)
    model.train(features[:300], labels[:300], 500, rng)
    model.calibrate(features[300:], labels[300:])
    assert model.temperature > 2


def test_words_in_similar_contexts_have_similar_vectors(spark):
    texts = ["the cat sleeps", "the dog sleeps", "we walk home"] * 3
    vectors = learn_word_vectors(make_documents_df(spark, texts))
    cat, dog, walk, unseen = vectors.pool(pa.array(["cat", "dog", "walk", "emu"]))[
        :, :CONTEXT_DIM
    ]
    assert cat @ dog == pytest.approx(1) and abs(cat @ walk) < 0.6 and not unseen.any()


def test_rare_words_in_large_vocabulary_are_distinguished_by_context(spark):
    common_text = " ".join(f"w{i}" for i in range(5000))
    good_words, poor_words = (
        [f"{prefix}{i}" for i in range(100, 160)] for prefix in "ab"
    )
    examples = [(common_text, n % 2) for n in range(4)]
    for words, context, quality in ((good_words, "fine", 1), (poor_words, "junk", 0)):
        examples += [
            (text, quality) for word in words for text in (word, f"{context} {word}")
        ]
    rows = [(key, *example) for key, example in enumerate(examples)]
    train_df = table(spark, "doc_id bigint, text string, quality int", rows)
    model = fit_quality_model(train_df, train_df)
    assert min(model.score(pa.array(good_words)).to_pylist()) > 0.9
    assert max(model.score(pa.array(poor_words)).to_pylist()) < 0.1


def test_high_frequency_word_preserves_context_vector_direction(spark):
    vectors = learn_word_vectors(
        make_documents_df(spark, ["the cat sleeps"] * 700 + ["the dog sleeps"])
    )
    cat, dog = vectors.pool(pa.array(["cat", "dog"]))[:, :CONTEXT_DIM]
    assert cat @ dog == pytest.approx(1, abs=1e-4)


def test_bounded_sample_respects_limit_and_includes_rare_stratum(spark):
    df = spark.range(5000).selectExpr(
        "id % 4000 AS id", "IF(id % 4000 < 10, 'rare', 'hot') kind"
    )
    sample = collect_by_key(bounded_sample(df, 100, df.kind), "id")
    assert (
        len(sample) == 100 and sum(row.kind == "rare" for row in sample.values()) == 10
    )
