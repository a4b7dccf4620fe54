"""Extract a page's main text as the contiguous token span with the highest total score.

Words score positively and tags negatively, so the best span has a high text-to-markup ratio. A
linear maximum-subarray scan finds it. The weights are learned from labelled pages by a structured
perceptron.
"""

from collections.abc import Iterable, Mapping, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    lit,
    make_valid_utf8,
    regexp_count,
    xxhash64,
)

from tickwright.llm.batches import map_texts, counts_to_offsets
from tickwright.llm.html_tokens import Token, tokenize
from tickwright.llm.sampling import bounded_sample

# Initial weight for each token type, also used as the fallback for features unseen in training.
INITIAL_WEIGHTS = {
    "word": 1.0,
    "headline-word": 6.0,
    "outer-word": 0.1,
    "link-word": 0.05,
    "furniture-word": 1e-6,
    "inline": -0.2,
    "block": -0.2,
    "container": -20.0,
    "inner-container": -0.2,
    "article": -60.0,
    "furniture": -2.0,
    "inner-furniture": -0.002,
}

_LEARNING_RATE = 0.1
# In training, the labelled span must score highest even with its word scores divided by this
# factor and all other word scores multiplied by it.
_MARGIN = 2.0
# Maximum change in a weight's log magnitude, so contradictory labels can't make it diverge.
_MAX_DRIFT = 6.0

_EXAMPLE_TYPE = (
    "struct<features: array<string>, sizes: array<int>, start: int, stop: int>"
)
_EXAMPLE_ARROW_TYPE = pa.struct(
    {
        "features": pa.list_(pa.string()),
        "sizes": pa.list_(pa.int32()),
        "start": pa.int32(),
        "stop": pa.int32(),
    }
)


def find_max_subarray(scores: np.ndarray) -> slice:
    """Return the maximum-sum slice: earliest and shortest on ties, empty if no score is positive."""
    prefix_sums = np.concatenate([[0], np.cumsum(scores)])
    stop = int(np.argmax(prefix_sums - np.minimum.accumulate(prefix_sums)))
    return slice(stop - int(np.argmin(prefix_sums[stop::-1])), stop)


def extract_page_text(html: str, weights: Mapping[str, float]) -> str:
    """Return the text of the blocks that overlap the highest-scoring span, one per line."""
    tokens = tokenize(html)
    scores = [
        t.size * (weights.get(t.feature) or _get_initial_weight(t.feature))
        for t in tokens
    ]
    span = tokens[find_max_subarray(np.array(scores))]
    if not span:
        return ""
    first, last = span[0].block, span[-1].block
    return "\n".join(
        _get_block_texts(
            token for token in tokens if first <= token.block <= last
        ).values()
    )


def extract_main_text(html: Column | str, weights: Mapping[str, float]) -> Column:
    """Extract the main text from a column of complete HTML pages.

    Character references are decoded, whitespace within a block is collapsed, and blocks are trimmed
    and joined with newlines. Boilerplate inside the span, such as an advert between two paragraphs,
    is removed. A page that is null, empty or all boilerplate yields an empty string. Rows are
    processed independently, and no other column is read.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page, weights) for page in pages.to_pylist()],
            pa.string(),
        )

    return map_texts(html, extract_batch, "string")


def label_by_markup(
    pages: DataFrame,
    max_pages: int = 1000,
    key_col: str = "page_id",
    html: str = "html",
) -> DataFrame:
    """Generate weak labels for `fit_weights` when no labelled pages are available.

    Up to `max_pages` pages with exactly one `<article>` get its text as their `main_text`.
    """

    def extract_article_texts(batch: pa.Array) -> pa.Array:
        article_tokens = (
            (t for t in tokenize(page) if t.in_article) for page in batch.to_pylist()
        )
        return pa.array(
            ["\n".join(_get_block_texts(tokens).values()) for tokens in article_tokens],
            pa.string(),
        )

    df = pages.select(key_col, html).toDF("id", "html")
    single_article_pages = df.filter(regexp_count("html", lit("<article[\\s>]")) == 1)
    label = map_texts("html", extract_article_texts, "string").alias("main_text")
    return bounded_sample(single_article_pages, max_pages).select("html", label)


def fit_weights(
    labelled_pages: DataFrame, max_pages: int = 1000, epochs: int = 5
) -> dict[str, float]:
    """Learn each feature's weight from at most `max_pages` rows of `html` and `main_text`.

    Updates are multiplicative, so word weights stay positive and tag weights negative. Rows are
    deduplicated. A page is skipped if none of its blocks matches a line of its label; if all pages
    are skipped, the result is empty and the initial weights apply.
    """

    def build_examples(pages: pa.Array, labels: pa.Array) -> pa.Array:
        return pa.array(
            map(_build_training_example, pages.to_pylist(), labels.to_pylist()),
            _EXAMPLE_ARROW_TYPE,
        )

    df = labelled_pages.select(
        *(make_valid_utf8(c).alias(c) for c in ("html", "main_text"))
    )
    example = arrow_udf(build_examples, _EXAMPLE_TYPE)("html", "main_text").alias(
        "example"
    )
    examples = df.dropna().select(xxhash64("html", "main_text").alias("id"), example)
    sample = examples.dropDuplicates(["id"]).orderBy("id").limit(max_pages)
    return _train(sample.select("id", "example.*").toArrow().sort_by("id"), epochs)


def _get_initial_weight(feature: str) -> float:
    return INITIAL_WEIGHTS[feature.partition(" ")[0]]


def _get_block_texts(tokens: Iterable[Token]) -> dict[int, str]:
    """Map each non-empty block to its whitespace-normalised text."""
    lines = {
        block: " ".join("".join(token.text for token in block_tokens).split())
        for block, block_tokens in groupby(
            (t for t in tokens if t.text), lambda token: token.block
        )
    }
    return {block: line for block, line in lines.items() if line}


def _build_training_example(
    html: str, label: str
) -> tuple[Sequence[str], Sequence[int], int, int]:
    """Return a page's token features and sizes, and the span that best matches its label."""
    tokens = tokenize(html)
    label_lines = {" ".join(line.split()) for line in label.split("\n")}
    signs = {
        block: 1 if line in label_lines else -1
        for block, line in _get_block_texts(tokens).items()
    }
    match_scores = [
        t.size * signs.get(t.block, 0) if t.text.strip() else 0 for t in tokens
    ]
    span = find_max_subarray(np.array(match_scores))
    return [t.feature for t in tokens], [t.size for t in tokens], span.start, span.stop


def _train(examples: pa.Table, epochs: int) -> dict[str, float]:
    examples = examples.filter(examples["stop"].to_numpy() > 0)
    if not len(examples):
        return {}
    features = examples["features"].combine_chunks()
    encoded = features.flatten().dictionary_encode()
    feature_names = encoded.dictionary.to_pylist()
    page_offsets = counts_to_offsets(features.value_lengths())[1:-1]
    pages = list(
        zip(
            np.split(encoded.indices.to_numpy(), page_offsets),
            np.split(
                examples["sizes"].combine_chunks().flatten().to_numpy(), page_offsets
            ),
            map(slice, examples["start"].to_pylist(), examples["stop"].to_pylist()),
        )
    )
    initial_weights = np.array([_get_initial_weight(name) for name in feature_names])
    log_scale = np.zeros(len(feature_names))
    log_scale_sum = np.zeros(len(feature_names))
    for feature_ids, sizes, target_span in pages * epochs:
        scores = (initial_weights * np.exp(log_scale))[feature_ids] * sizes
        residual = np.zeros(len(scores))
        residual[target_span] = 1
        margin_scale = np.where(scores > 0, _MARGIN ** (1 - 2 * residual), 1)
        residual[find_max_subarray(scores * margin_scale)] -= 1
        # Update each feature in proportion to its score where the target and prediction differ.
        update = np.bincount(feature_ids, residual * scores, len(feature_names))
        if update.any():
            log_scale += _LEARNING_RATE * update / np.abs(update).max()
            log_scale.clip(-_MAX_DRIFT, _MAX_DRIFT, out=log_scale)
        log_scale_sum += log_scale
    averaged_weights = initial_weights * np.exp(log_scale_sum / (len(pages) * epochs))
    return dict(zip(feature_names, averaged_weights.tolist()))
