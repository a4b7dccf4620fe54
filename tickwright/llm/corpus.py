"""Corpus table schemas and readers for the built-in jobs."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tickwright.llm.batches import limit_batch_bytes
from tickwright.schemas import Table
from tickwright.sources.tables import read_table

DOCUMENTS = Table(
    "documents",
    ("doc_id",),
    dict(
        doc_id="bigint", text="string", lang="string", source="string", n_chars="bigint"
    ),
)
LABELS = Table("labels", ("doc_id",), dict(doc_id="bigint", quality="int", toxic="int"))
PAGES = Table(
    "pages", ("page_id",), dict(page_id="bigint", url="string", html="string")
)
EMBEDDINGS = Table(
    "embeddings",
    ("vec_id",),
    dict(vec_id="bigint", embedding="array<float>", label="int"),
)


def read_corpus(spark: SparkSession, input_dir: str, table: Table) -> DataFrame:
    """Read a corpus table and limit the session's Arrow batch size to handle long texts."""
    limit_batch_bytes(spark)
    return read_table(spark, input_dir, table)


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return a vocabulary file's path in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
