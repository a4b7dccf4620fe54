"""A quality classifier: a two-layer MLP over pooled random-indexing word vectors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from tickwright.llm.batches import list_array_to_matrix, map_texts, matrix_to_list_array
from tickwright.llm.networks import (
    Adam,
    cross_entropy_gradient,
    random_weights,
    softmax,
)
from tickwright.llm.random_indexing import POOLED_DIM, WordVectors, learn_word_vectors
from tickwright.llm.sampling import select_rows_by_id, sample_ids
from tickwright.sources.scratch import materialise, scratch_scope

HIDDEN_UNITS = 64

_BATCH_ROWS = 128
# One in this many sampled rows is held out of training for temperature calibration.
_CALIBRATION_STEP = 5
_TEMPERATURES = np.geomspace(0.25, 8, 101)


class QualityModel:
    """A binary text classifier made of word vectors, an MLP and temperature scaling."""

    def __init__(self, vectors: WordVectors, rng: np.random.Generator):
        self._vectors = vectors
        self._centre = np.zeros(POOLED_DIM)
        self._layers = [
            random_weights(rng, 0.3, POOLED_DIM, HIDDEN_UNITS),
            np.zeros(HIDDEN_UNITS, np.float32),
            np.zeros((HIDDEN_UNITS, 2), np.float32),
            np.zeros(2, np.float32),
        ]
        self.temperature = 1.0

    def score(self, texts: pa.Array) -> pa.Array:
        _, logits = self._forward(self._vectors.pool(texts) - self._centre)
        return pa.array(softmax(logits / self.temperature)[:, 1])

    def train(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        steps: int,
        rng: np.random.Generator,
    ) -> None:
        self._centre = features.mean(axis=0)
        inputs = (features - self._centre).astype(np.float32)
        optimiser = Adam(self._layers, 0.01, steps, decay=0.1)
        for _ in range(steps):
            batch_indices = rng.integers(len(inputs), size=_BATCH_ROWS)
            batch = inputs[batch_indices]
            hidden, logits = self._forward(batch)
            d_logits = cross_entropy_gradient(logits, labels[batch_indices])
            d_hidden = (d_logits @ self._layers[2].T) * (hidden > 0)
            optimiser.step(
                [
                    batch.T @ d_hidden,
                    d_hidden.sum(0),
                    hidden.T @ d_logits,
                    d_logits.sum(0),
                ]
            )

    def calibrate(self, features: np.ndarray, labels: np.ndarray) -> None:
        """Select the temperature that minimises cross-entropy on held-out rows.

        Uses label smoothing. Without it, a small calibration set that happens to be classified
        perfectly would drive the temperature to zero.
        """
        _, logits = self._forward(features - self._centre)
        margins = (
            (logits[:, 1] - logits[:, 0]) * (2 * labels - 1) / _TEMPERATURES[:, None]
        )
        losses = np.logaddexp(0, -margins) + margins / (len(labels) + 2)
        self.temperature = float(_TEMPERATURES[losses.mean(axis=1).argmin()])

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self._layers
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return hidden, hidden @ output_weights + output_bias


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    steps: int = 1500,
    seed: int = 0,
    key_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Fit the word vectors, network and temperature on at most `max_documents` labelled texts.

    Every word in the sample gets a context vector. Out-of-vocabulary words have only a form vector.

    `labels` maps each key to 1 (high quality) or 0 (low quality). Other values and keys with no
    matching document are ignored. Duplicate keys count once, with their lowest label. If no
    document is labelled, the model scores every text 0.5. The result doesn't depend on row order
    or partitioning.
    """
    texts = documents.select(key_col, text_col).toDF("id", "text")
    valid_labels = (
        labels.select(key_col, label_col)
        .toDF("id", "label")
        .filter(col("label").isin(0, 1))
    )
    with scratch_scope(documents.sparkSession):
        ids = sample_ids(valid_labels.join(texts, "id", "left_semi"), max_documents)
        sampled_labels = broadcast(materialise(select_rows_by_id(valid_labels, ids)))
        sample = materialise(
            select_rows_by_id(texts, sampled_labels).join(sampled_labels, "id")
        )
        vectors = learn_word_vectors(sample)

        def pool_batch(batch: pa.Array) -> pa.Array:
            return matrix_to_list_array(vectors.pool(batch).astype(np.float32))

        pooled = map_texts("text", pool_batch, "array<float>").alias("pooled")
        table = sample.select("id", "label", pooled).toArrow().sort_by("id")

    rng = np.random.default_rng(seed)
    model = QualityModel(vectors, rng)
    if len(table):
        features = list_array_to_matrix(table["pooled"])
        targets = table["label"].to_numpy().astype(int)
        held_out = rng.permutation(len(table)) < len(table) // _CALIBRATION_STEP
        model.train(features[~held_out], targets[~held_out], steps, rng)
        if held_out.any():
            model.calibrate(features[held_out], targets[held_out])
    return model


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Return the probability that each text is high quality, scored on the full text.

    Null, empty and blank texts all get the score of a text with no words. Rows are scored
    independently, and no other column is read.
    """
    return map_texts(text, model.score, "double")
