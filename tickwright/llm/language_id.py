"""Language identification with a byte-level convolutional neural network.

Each text is split into overlapping fixed-length windows. Filters of several widths are convolved
over each window, the max-pooled activations feed a softmax layer, and the window probabilities
are averaged. Convolution over one-hot bytes reduces to a sum of table lookups, so the one-hot
input is never materialised.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tickwright.llm.batches import (
    to_list_array,
    map_texts,
    counts_to_offsets,
    segment_positions,
    flatten_text_bytes,
    segment_sums,
)
from tickwright.llm.networks import (
    Adam,
    cross_entropy_gradient,
    random_weights,
    softmax,
)
from tickwright.llm.sampling import bounded_sample

UNDETERMINED = "und"

WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 32

# Windows overlap just enough for every n-gram of a text to be fully contained in one of them.
_WINDOW_STRIDE = WINDOW_BYTES - max(FILTER_WIDTHS) + 1
_BATCH_WINDOWS = 32
_SPACE = ord(" ")
# ASCII digits and punctuation carry little language signal, so they are mapped to spaces.
_BYTE_NORMALISATION_TABLE = np.array(
    [b if b > 127 or chr(b).isalpha() else _SPACE for b in range(256)], np.uint8
)


class LanguageModel:
    """Language classifier holding the network weights and the language label of each output."""

    def __init__(self, languages: Sequence[str], rng: np.random.Generator):
        self.languages = list(languages)
        self._filters = [
            random_weights(rng, 0.1, width, 256, FILTERS_PER_WIDTH)
            for width in FILTER_WIDTHS
        ]
        num_features = len(FILTER_WIDTHS) * FILTERS_PER_WIDTH
        self._weights = random_weights(rng, 0.1, num_features, len(languages))
        self._bias = np.zeros(len(languages), np.float32)

    def predict(self, texts: pa.Array) -> pa.Array:
        labels, (score, certainty) = np.full(len(texts), -1), np.zeros((2, len(texts)))
        has_letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letters.any():
            probs, certainty[has_letters] = self._chances(texts.filter(has_letters))
            labels[has_letters], score[has_letters] = probs.argmax(axis=1), probs.max(
                axis=1
            )
        languages = pa.array(
            np.array([*self.languages, UNDETERMINED], object)[labels], pa.string()
        )
        return pa.StructArray.from_arrays(
            [languages, score, certainty], ["lang", "score", "certainty"]
        )

    def train(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        steps: int,
        rng: np.random.Generator,
    ) -> None:
        optimiser = Adam(
            [*self._filters, self._weights, self._bias], 0.02, steps, decay=0.01
        )
        for _ in range(steps):
            indices = rng.integers(len(windows), size=_BATCH_WINDOWS)
            # Truncate about half of the windows to simulate short texts.
            cutoffs = rng.integers(8, 2 * WINDOW_BYTES, size=(len(indices), 1))
            batch = np.where(
                np.arange(WINDOW_BYTES) < cutoffs, windows[indices], _SPACE
            )
            optimiser.step(self._gradients(batch, labels[indices]))

    def _chances(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's mean class probabilities and mean top probability.

        Both are averaged over the text's windows, weighted by letter count.
        """
        windows, window_counts = _split_into_windows(texts)
        pooled = np.empty(
            (len(windows), len(FILTER_WIDTHS), FILTERS_PER_WIDTH), np.float32
        )
        for start in range(0, len(windows), _BATCH_WINDOWS):
            batch = slice(start, start + _BATCH_WINDOWS)
            inputs = np.ascontiguousarray(windows[batch].T, np.intp)
            for index, filters in enumerate(self._filters):
                pooled[batch, index] = _convolve(inputs, filters).max(axis=0)
        probs = softmax(pooled.reshape(len(windows), -1) @ self._weights + self._bias)
        letter_counts = np.count_nonzero(windows != _SPACE, axis=1)[:, None]
        weighted = np.column_stack([probs, probs.max(axis=1)]) * letter_counts
        means = segment_sums(weighted, window_counts) / segment_sums(
            letter_counts, window_counts
        )
        return means[:, :-1], means[:, -1]

    def _gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        inputs = np.ascontiguousarray(windows.T, np.intp)
        activations = [_convolve(inputs, filters) for filters in self._filters]
        pooled = np.hstack([activation.max(axis=0) for activation in activations])
        logits_grad = cross_entropy_gradient(
            pooled @ self._weights + self._bias, labels
        )
        pooled_grads = np.hsplit(logits_grad @ self._weights.T, len(activations))

        # Max pooling routes a filter's gradient only to the bytes at its maximum activation.
        filter_grads = [np.zeros_like(filters) for filters in self._filters]
        for filter_grad, activation, pooled_grad in zip(
            filter_grads, activations, pooled_grads
        ):
            max_positions = activation.argmax(axis=0)
            for offset, table in enumerate(filter_grad):
                input_bytes = np.take_along_axis(
                    windows, max_positions + offset, axis=1
                )
                np.add.at(
                    table, (input_bytes, np.arange(FILTERS_PER_WIDTH)), pooled_grad
                )
        return [*filter_grads, pooled.T @ logits_grad, logits_grad.sum(axis=0)]


def _convolve(inputs: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Convolve bytes shaped (position, window) into activations shaped (position, window, filter)."""
    num_positions = len(inputs) - len(filters) + 1
    activations = filters[0].take(inputs[:num_positions], axis=0)
    for offset in range(1, len(filters)):
        activations += filters[offset].take(
            inputs[offset : offset + num_positions], axis=0
        )
    return activations


def _split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return space-padded windows covering the lower-cased texts, and the window count per text."""
    data, lengths = flatten_text_bytes(
        pc.binary_join_element_wise("", pc.utf8_lower(texts), " ")
    )
    window_counts = -(-lengths // _WINDOW_STRIDE)
    text_idx, window_idx = segment_positions(window_counts)
    padded = np.append(
        _BYTE_NORMALISATION_TABLE[data], np.full(WINDOW_BYTES, _SPACE, np.uint8)
    )
    windows = sliding_window_view(padded, WINDOW_BYTES)[
        counts_to_offsets(lengths)[text_idx] + window_idx * _WINDOW_STRIDE
    ]
    windows[
        np.arange(WINDOW_BYTES)
        >= (lengths[text_idx] - window_idx * _WINDOW_STRIDE)[:, None]
    ] = _SPACE
    return windows, window_counts


def fit_language_model(
    documents_df: DataFrame,
    max_documents: int = 10_000,
    windows_per_document: int = 8,
    steps: int = 800,
    seed: int = 0,
    key_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train on at most `max_documents` labelled documents, stratified evenly by language.

    Each document contributes up to `windows_per_document` evenly spaced windows. Rows with a null
    key, a null language or no letters are ignored, and a duplicate key counts once. If no rows are
    usable, the model has no languages. The result doesn't depend on row order or partitioning.
    """

    def sample_windows(texts: pa.Array) -> pa.Array:
        windows, counts = _split_into_windows(texts)
        sample_sizes = np.minimum(counts, windows_per_document)
        text_idx, sample_idx = segment_positions(sample_sizes)
        indices = counts_to_offsets(counts)[text_idx] + (2 * sample_idx + 1) * counts[
            text_idx
        ] // (2 * sample_sizes[text_idx])
        return to_list_array(
            windows[indices].view(np.int8).ravel(), sample_sizes * WINDOW_BYTES
        )

    labelled_df = documents_df.select(key_col, lang_col, text_col).toDF(
        "id", "lang", "text"
    )
    sample = (
        bounded_sample(
            labelled_df.filter("lang IS NOT NULL"), max_documents, col("lang")
        )
        .filter(col("text").rlike(r"\p{L}"))
        .select(
            "id",
            "lang",
            map_texts("text", sample_windows, "array<tinyint>").alias("bytes"),
        )
        .toArrow()
        .sort_by("id")
    )
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    model = LanguageModel(languages, rng)
    if len(languages) > 1:
        windows = pc.list_flatten(sample["bytes"]).to_numpy().view(np.uint8)
        window_counts = pc.list_value_length(sample["bytes"]).to_numpy() // WINDOW_BYTES
        model.train(
            windows.reshape(-1, WINDOW_BYTES),
            np.repeat(labels, window_counts),
            steps,
            rng,
        )
    return model


def predict_language(text_col: Column | str, model: LanguageModel) -> Column:
    """Return a struct of each full text's predicted `lang`, its probability `score`, and `certainty`.

    For multilingual text, `lang` is the dominant language and `score` approximates its share.
    `certainty` stays high as long as each passage is clearly in some known language.

    A text that is null or has no letters gets `und` with both values 0, as does every text if the
    model has no languages. Ties go to the language that sorts first. Rows are scored independently,
    and no other column is read.
    """
    return map_texts(
        text_col,
        model.predict,
        "struct<lang: string, score: double, certainty: double>",
    )
