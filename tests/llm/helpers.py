"""Small synthetic corpora and a brute-force reference implementation of connected components."""

import random
from collections.abc import Callable, Sequence
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Synthetic edge cases: blank text, no whitespace, repetition, mixed scripts, control characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "a",
    "it's  they'll   'x \n\n  end  ",
    "1234567890 3.14 ½ ٣",
    "Ωmega 株式会社 😀👍🏽 é ﬁ Ａ",
    "nul\x00 bell\x07 \x1c\x1d \x85 no\xa0break line　wide",
    "<|endoftext|> <s></s> <unk> <0x41> ▁marked▁▁",
    " " * 70 + "the" + "!" * 70,
    "ab" * 300,
]


def table(spark, ddl: str, rows: Sequence[tuple]):
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema), ddl)


def make_documents_df(spark, texts: Sequence[str | None]):
    """Build a documents DataFrame with sequential `doc_id` values starting at 0."""
    return table(spark, "doc_id bigint, text string", list(enumerate(texts)))


def evaluate_expression(spark, texts: Sequence[str | None], expression) -> list:
    """Evaluate an expression over the `text` column and return the results in input order."""
    rows = make_documents_df(spark, texts).select("doc_id", expression).collect()
    return [value for _, value in sorted(rows, key=lambda row: row.doc_id)]


def read_table_by_key(data_dir: str, table_name: str, key_col: str) -> dict:
    return {
        row[key_col]: row
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    }


def random_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def brute_force_components(items: dict, is_linked: Callable) -> dict:
    """Map each key to (minimum key in its connected component, degree) by comparing all pairs."""
    neighbours = {key: set() for key in items}
    for left, right in combinations(items, 2):
        if is_linked(items[left], items[right]):
            neighbours[left].add(right)
            neighbours[right].add(left)
    component_ids = {}
    for key in sorted(items):
        stack = [key]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = key
                stack += neighbours[node]
    return {key: (component_ids[key], len(neighbours[key])) for key in items}
