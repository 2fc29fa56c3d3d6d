"""A small multilayer perceptron trained with MLlib.

Each row is a single time step, so its ``sequence`` needs no recurrent layers. Training runs
full-batch L-BFGS on the cross-entropy loss; tasks aggregate their gradients, and only the weights
leave the executors.
"""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.ml.classification import MultilayerPerceptronClassificationModel as Network
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, flatten, posexplode

from panelspark.functions.columns import to_aliased_columns
from panelspark.models.scoring import scores_by_model
from panelspark.models.training import dealt_rows
from panelspark.operators.evaluation import holdout_loss, with_prediction
from panelspark.operators.features import NETWORK_FEATURES
from panelspark.study import CLASS_NAMES
from panelspark.workspace import materialize

LAYER_SIZES = (len(NETWORK_FEATURES), 64, 32, len(CLASS_NAMES))

# Small enough for a chunk's activations to fit in the CPU cache.
_ROWS_PER_CHUNK = 512


def _feature_vector() -> Column:
    return array_to_vector(flatten("sequence")).alias("features")


def train_by_epoch(
    train_df: DataFrame, epochs: int = 20, steps: int = 2, seed: int = 42
) -> list[Network]:
    """Train a network to predict ``mood_class`` from ``sequence`` and return one model per epoch.

    Each epoch warm-starts from the previous one and runs up to ``steps`` iterations. An empty input
    returns an empty list.
    """
    estimator = MultilayerPerceptronClassifier(
        layers=list(LAYER_SIZES), maxIter=steps, seed=seed
    )
    partitioned_df = dealt_rows(
        train_df.select("seq", "sequence", "mood_class"), estimator.getBlockSize()
    )
    if partitioned_df is None:
        return []
    examples = materialize(
        partitioned_df.select(_feature_vector(), col("mood_class").alias("label"))
    )
    networks = []
    for _ in range(epochs):
        networks.append(estimator.fit(examples))
        estimator.setInitialWeights(networks[-1].weights)
    return networks


def train_network(
    train_df: DataFrame, steps: int = 20, seed: int = 42
) -> Network | None:
    """Fit a network once to predict ``mood_class`` from ``sequence``. Return None for empty input."""
    return next(iter(train_by_epoch(train_df, 1, steps, seed)), None)


def score_with_network(network: Network | None, df: DataFrame) -> DataFrame:
    """Replace ``sequence`` with ``scores``, one probability column per class and ``predicted``.

    If ``network`` is None, the result is empty.
    """
    if network is None:
        scored = df.limit(0).withColumn("scores", expr("array(0D)"))
    else:
        disabled_outputs = {network.rawPredictionCol: "", network.predictionCol: ""}
        scored = network.transform(df.select("*", _feature_vector()), disabled_outputs)
        scored = scored.select(
            *df.columns, vector_to_array("probability").alias("scores")
        )
    return with_prediction(scored.drop("sequence"))


def _predict_probabilities(weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Run a forward pass on ``x``. ``weights`` holds each layer's matrix followed by its biases."""
    for layer, (n_in, n_out) in enumerate(pairwise(LAYER_SIZES)):
        if layer:
            x = 1 / (1 + np.exp(-x))
        layer_weights = weights[: (n_in + 1) * n_out]
        weights = weights[(n_in + 1) * n_out :]
        x = x @ layer_weights[:-n_out].reshape(n_in, n_out) + layer_weights[-n_out:]
    exp_logits = np.exp(x - x.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _score_batch_by_epoch(
    epoch_weights: Sequence[np.ndarray], batch: np.ndarray
) -> np.ndarray:
    scores = np.empty((len(batch), len(epoch_weights), LAYER_SIZES[-1]))
    for start in range(0, len(batch), _ROWS_PER_CHUNK):
        chunk = slice(start, start + _ROWS_PER_CHUNK)
        for epoch, weights in enumerate(epoch_weights):
            scores[chunk, epoch] = _predict_probabilities(weights, batch[chunk])
    return scores


def compute_learning_curve(networks: Sequence[Network], df: DataFrame) -> DataFrame:
    """Compute per-epoch row count, loss and accuracy for both ``is_test`` splits in a single pass.

    MLlib would score one row and one network at a time, so tasks apply the weights to batches.
    """
    score_fn = partial(
        _score_batch_by_epoch, [network.weights.toArray() for network in networks]
    )
    epoch_scores = posexplode(scores_by_model(flatten("sequence"), score_fn)).alias(
        "epoch", "scores"
    )
    scored = df.select(
        "is_test", *to_aliased_columns(actual="mood_class"), epoch_scores
    )
    predictions = with_prediction(scored.withColumn("epoch", col("epoch") + 1))
    train_filter = "FILTER (WHERE NOT is_test)"
    test_filter = "FILTER (WHERE is_test)"
    return (
        holdout_loss(predictions, ["epoch", "is_test"])
        .groupBy("epoch")
        .agg(
            *to_aliased_columns(
                train_rows=f"max(n) {train_filter}",
                test_rows=f"max(n) {test_filter}",
                train_loss=f"max(log_loss) {train_filter}",
                train_accuracy=f"max(accuracy) {train_filter}",
                test_loss=f"max(log_loss) {test_filter}",
                test_accuracy=f"max(accuracy) {test_filter}",
            )
        )
    )
