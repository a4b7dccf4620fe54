"""Corpus pipeline: filter by language and quality, deduplicate, mix sources and tokenize.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last preserve the columns of `docs`, including extra ones. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from tickwright.llm import byte_bpe, mixing
from tickwright.llm.batches import limit_batch_bytes
from tickwright.llm.corpus import DOCUMENTS, LABELS, read_corpus, get_tokenizer_path
from tickwright.llm.jaccard_join import drop_near_duplicates
from tickwright.llm.language_id import fit_language_model, predict_language
from tickwright.llm.quality_classifier import fit_quality_model, quality_score
from tickwright.llm.queries import MIN_QUALITY, RANK_FILE, SOURCE_WEIGHTS
from tickwright.sources.scratch import materialise

MIN_LANGUAGE_CONFIDENCE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents likely to be written in one or more of the languages labelled in `lang`.

    Drops documents whose text is null or has no letters. If no row has a `lang`, drops all rows.
    """
    limit_batch_bytes(spark)
    model = fit_language_model(docs)
    return docs.filter(
        predict_language("text", model)["certainty"] >= MIN_LANGUAGE_CONFIDENCE
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on `labels`; keep all rows if none is labelled."""
    model = fit_quality_model(docs, read_corpus(spark, sf_dir, LABELS))
    return docs.filter(quality_score("text", model) >= MIN_QUALITY)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest `doc_id` in each cluster."""
    limit_batch_bytes(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so that word counts per source follow the source weights.

    Upsampled copies share the original `doc_id`. A null source is treated as a separate source.
    """
    sizes_df = mixing.compute_source_sizes(docs, mixing.word_count("text"))
    return mixing.resample_documents(
        docs,
        mixing.with_sampling_rates(
            mixing.with_round_robin_weights(sizes_df, SOURCE_WEIGHTS)
        ),
    )


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids, token count and a round-trip flag per row, treating null text as empty."""
    limit_batch_bytes(spark)
    vocabulary = byte_bpe.load_vocabulary(get_tokenizer_path(RANK_FILE))
    text_bytes = coalesce("text", lit("")).cast("binary")
    return docs.withColumn("coded", byte_bpe.round_trip("text", vocabulary)).select(
        "doc_id",
        "lang",
        "source",
        col("coded.ids").alias("token_ids"),
        size("coded.ids").cast("bigint").alias("n_tokens"),
        (col("coded.decoded") == text_bytes).alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", keep_one_of_each),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each output as Parquet in shared storage."""
    docs = read_corpus(spark, sf_dir, DOCUMENTS)
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
