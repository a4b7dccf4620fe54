"""Check that every built-in query returns one row per input row on empty and edge-case inputs."""

import pytest

from tests.helpers import write_table
from tests.llm.helpers import EDGE_CASE_TEXTS
from tickwright.llm import queries
from tickwright.llm.corpus import DOCUMENTS, EMBEDDINGS, LABELS, PAGES

QUERIES = [
    queries.rule_verdicts,
    queries.near_duplicate_classes,
    queries.main_texts,
    queries.bpe_round_trip,
    queries.source_mix,
    queries.embedding_duplicates,
    queries.quality_scores,
    queries.token_counts,
    queries.language_predictions,
]


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS], ids=["empty", "odd"])
@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_returns_one_row_per_input_row_without_nulls(spark, tmp_path, query, texts):
    rows = [
        {
            "doc_id": row_id,
            "page_id": row_id,
            "vec_id": row_id,
            "text": text,
            "html": text,
        }
        for row_id, text in enumerate(texts)
    ]
    for table in (DOCUMENTS, LABELS, PAGES, EMBEDDINGS):
        write_table(tmp_path, table, rows)
    actual = query(spark, str(tmp_path)).drop("url", "source").collect()
    assert sorted(row[0] for row in actual) == list(range(len(texts)))
    assert all(value is not None for row in actual for value in row)
