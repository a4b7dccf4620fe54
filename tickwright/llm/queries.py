"""Predefined corpus queries. Each takes `(spark, data_dir)` and processes its full input table."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    arrow_udf,
    coalesce,
    col,
    crc32,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
)

from tickwright.llm import byte_bpe, html_extraction, mixing, quality_rules
from tickwright.llm.corpus import (
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    PAGES,
    read_corpus,
    get_tokenizer_path,
)
from tickwright.llm.embedding_dedup import embedding_components
from tickwright.llm.jaccard_join import jaccard_classes
from tickwright.llm.language_id import fit_language_model, predict_language
from tickwright.llm.quality_classifier import fit_quality_model, quality_score
from tickwright.llm.token_counts import count_tokens, load_token_counter
from tickwright.sources.scratch import materialise

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
MIN_QUALITY = 0.3
SOURCE_WEIGHTS = (5, 2, 1)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol, line and repeat counts, and whether it passes the rules.

    `base_failed` flags documents that are too short or too repetitive.
    """
    base_rule_names = lit([rule.name for rule in quality_rules.BASE_RULES])
    return quality_rules.with_rule_verdicts(
        read_corpus(spark, data_dir, DOCUMENTS)
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rule_names).alias("base_failed"),
        "kept",
        "failed_rules",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class and link count, at Jaccard >= 0.8 over five-word shingles."""
    return jaccard_classes(read_corpus(spark, data_dir, DOCUMENTS))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages that have article markup."""
    pages = read_corpus(spark, data_dir, PAGES)
    weights = html_extraction.fit_weights(html_extraction.label_by_markup(pages))
    texts = pages.select(
        "page_id",
        "url",
        html_extraction.extract_main_text("html", weights).alias("text"),
    )
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""

    def summarise(batch: pa.Array) -> pa.Array:
        token_ids, decoded = batch.flatten()
        packed_ids = (ids.values.to_numpy().astype("<u4") for ids in token_ids)
        summary = {
            "n_tokens": token_ids.value_lengths().cast(pa.int64()),
            "ids_sha256": [hashlib.sha256(ids).hexdigest() for ids in packed_ids],
            "decoded_sha256": [
                hashlib.sha256(data).hexdigest() for data in decoded.to_pylist()
            ],
        }
        return pa.record_batch(summary).to_struct_array()

    round_trip = byte_bpe.round_trip(
        "text", byte_bpe.load_vocabulary(get_tokenizer_path(RANK_FILE))
    )
    summary_udf = arrow_udf(
        summarise, "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    )
    documents = read_corpus(spark, data_dir, DOCUMENTS)
    return documents.select("doc_id", summary_udf(round_trip).alias("summary")).select(
        "doc_id", "summary.*"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    documents = read_corpus(spark, data_dir, DOCUMENTS)
    size = mixing.word_count("text").alias("size")
    row_id = monotonically_increasing_id().alias("row")
    doc_sizes = materialise(documents.select(row_id, "doc_id", "source", size))
    sources = mixing.with_round_robin_weights(
        mixing.compute_source_sizes(doc_sizes, "size"), SOURCE_WEIGHTS
    )
    rates = materialise(mixing.with_sampling_rates(sources))
    # Union in a zero-count row per document so that unsampled documents also appear in the output.
    sampled = mixing.resample_documents(doc_sizes, rates).withColumn(
        "taken", col("size")
    )
    totals = (
        sampled.unionByName(doc_sizes.withColumn("taken", lit(0)))
        .groupBy(*doc_sizes.columns)
        .agg(F.sum("taken").alias("taken"))
    )
    return totals.join(rates, totals["source"].eqNullSafe(rates["source"])).select(
        "doc_id", "size", "source_size", "target", "taken", totals["source"]
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and connected component within its label, at cosine 0.93."""
    return embedding_components(read_corpus(spark, data_dir, EMBEDDINGS))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out a fifth of labels."""
    documents = read_corpus(spark, data_dir, DOCUMENTS)
    held_out = _in_fold(0, of=5)
    model = fit_quality_model(
        documents, read_corpus(spark, data_dir, LABELS).filter(~held_out)
    )
    return documents.select(
        "doc_id",
        held_out.alias("held_out"),
        quality_score("text", model).alias("score"),
    ).withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counter = load_token_counter(get_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    counts = read_corpus(spark, data_dir, DOCUMENTS).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        count_tokens("text", counter).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out of training."""
    documents = read_corpus(spark, data_dir, DOCUMENTS)
    held_out = _in_fold(1, of=3)
    model = fit_language_model(documents.filter(~held_out))
    return documents.withColumn("guess", predict_language("text", model)).select(
        "doc_id",
        held_out.alias("held_out"),
        col("guess.lang").alias("lang_pred"),
        "guess.score",
    )


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % of == fold
