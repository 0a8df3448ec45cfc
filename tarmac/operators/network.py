"""Training of a small neural network on many rows, in mini-batches.

The rows are dealt into shares of a fixed size. In each pass every share is gone
through by one task, which takes a step after each small batch of rows; the mean of
all shares' weights starts the next pass. So a few passes do where an optimiser that
takes one step a pass needs a hundred, and a task's work and memory stay the same
however many rows there are.

Weights are one flat vector in the order of MLlib's ``MultilayerPerceptronClassifier``,
whose network this is: sigmoid layers, then softmax.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows of a share, on average, and the rows between two steps.
SHARE_ROWS, BATCH_ROWS = 250_000, 256
# A small share is gone through again until a pass has made so many steps.
LEAST_STEPS = 200


def start_weights(layers: list[int], seed: int) -> np.ndarray:
    """Random weights, smaller the more inputs a layer has."""
    draw = np.random.default_rng(seed)
    return np.concatenate([draw.uniform(-2.4, 2.4, (n + 1) * out) / np.sqrt(n) for n, out in zip(layers, layers[1:])])


def _by_layer(weights: np.ndarray, layers: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each layer's matrix and offsets, as views of the flat vector."""
    found, at = [], 0
    for n, out in zip(layers, layers[1:]):
        found.append((weights[at:at + n * out].reshape(n, out), weights[at + n * out:at + (n + 1) * out]))
        at += (n + 1) * out
    return found


def gradient(weights: np.ndarray, layers: list[int], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Gradient of the mean log loss of rows ``x`` with classes ``y``."""
    parts, seen = _by_layer(weights, layers), [x]
    for matrix, offsets in parts[:-1]:
        seen.append(0.5 + 0.5 * np.tanh(0.5 * (seen[-1] @ matrix + offsets)))
    out = seen[-1] @ parts[-1][0] + parts[-1][1]
    out = np.exp(out - out.max(axis=1, keepdims=True))
    error = out / out.sum(axis=1, keepdims=True)
    error[np.arange(len(y)), y] -= 1
    error /= len(y)
    found = np.empty_like(weights)
    for k, (matrix, offsets) in reversed(list(enumerate(_by_layer(found, layers)))):
        matrix[...], offsets[...] = seen[k].T @ error, error.sum(axis=0)
        error = (error @ parts[k][0].T) * seen[k] * (1 - seen[k])
    return found


def _descend(weights: np.ndarray, layers: list[int], x: np.ndarray, y: np.ndarray, rate: float,
             draw: np.random.Generator) -> np.ndarray:
    """Adam steps over all rows in random order."""
    weights = weights.astype(np.float32)
    mean, square, step = np.zeros_like(weights), np.zeros_like(weights), 0
    while step < LEAST_STEPS:
        order = draw.permutation(len(y))
        for at in range(0, len(y), BATCH_ROWS):
            batch = order[at:at + BATCH_ROWS]
            slope = gradient(weights, layers, x[batch], y[batch])
            step += 1
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope * slope - square)
            weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return weights


def shares(df: DataFrame, features: str, label: str, size: int) -> DataFrame:
    """The rows as plain numbers, dealt evenly into shares and kept; unpersist them after training."""
    values = vector_to_array(F.col(features), "float32")
    rows = df.select(*[values[k].alias(f"x{k}") for k in range(size)], F.col(label).cast("int").alias("y"))
    dealt = rows.repartition(max(1, -(-df.count() // SHARE_ROWS)))
    # Shuffled rows arrive in any order; sorted, a rerun takes the same steps.
    return dealt.sortWithinPartitions(*rows.columns).persist(StorageLevel.MEMORY_AND_DISK)


def train_pass(rows: DataFrame, weights: np.ndarray, layers: list[int], rate: float, seed: int) -> np.ndarray:
    """Weights after one pass over all ``shares``: the mean over them, by their rows."""
    def descend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [b.to_numpy(np.float32) for b in batches if len(b)]
        if parts:
            share = np.concatenate(parts)
            found = _descend(weights, layers, share[:, :-1], share[:, -1].astype(int), rate, np.random.default_rng(seed))
            yield pd.DataFrame({"weights": [found.astype(float)], "num_rows": [float(len(share))]})

    found = rows.mapInPandas(descend, "weights array<double>, num_rows double")
    mean: DenseVector = found.select(Summarizer.mean(array_to_vector("weights"), F.col("num_rows"))).first()[0]
    return mean.toArray()
