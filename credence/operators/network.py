"""Train MLlib's multilayer perceptron with matrix products in NumPy.

Hidden layers are sigmoid, the output is a softmax, and the loss is the mean
negative log probability of the label, as in MLlib. Each step is one Spark job:
a task adds up the loss and the gradient of its rows, and only these sums reach
the driver, which picks the next weights (L-BFGS). The result is an ordinary
MLlib model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_AT_ONCE = 512  # A layer's outputs for these stay in the processor's cache.
REMEMBERED_STEPS = 10
TRIES_PER_STEP = 20


def layer_weights(weights: np.ndarray, layers: Sequence[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Views of the flat weights: per layer the matrix (inputs by outputs) and the bias."""
    parts, at = [], 0
    for n_in, n_out in zip(layers, layers[1:]):
        end = at + n_in * n_out
        parts.append((weights[at:end].reshape(n_in, n_out), weights[end : end + n_out]))
        at = end + n_out
    return parts


def loss_and_gradient(weights: np.ndarray, layers: Sequence[int], x: np.ndarray, label: np.ndarray) -> tuple[float, np.ndarray]:
    """Summed loss of the rows and its gradient, laid out as the weights."""
    parts = layer_weights(weights, layers)
    outputs = [x]
    for matrix, bias in parts[:-1]:
        z = outputs[-1] @ -matrix
        z -= bias
        with np.errstate(over="ignore"):  # Beyond the largest number the output is 0, which is right.
            np.exp(z, out=z)
        z += 1
        outputs.append(np.reciprocal(z, out=z))
    z = outputs[-1] @ parts[-1][0] + parts[-1][1]
    z -= z.max(axis=1, keepdims=True)
    log_p = z - np.log(np.exp(z).sum(axis=1, keepdims=True))
    rows = np.arange(len(x))
    loss = -float(log_p[rows, label].sum(dtype=np.float64))
    error = np.exp(log_p)
    error[rows, label] -= 1
    gradient = np.empty_like(weights)
    slots = layer_weights(gradient, layers)
    for k in range(len(parts) - 1, -1, -1):
        slots[k][0][:] = outputs[k].T @ error
        slots[k][1][:] = error.sum(axis=0)
        if k:
            error = error @ parts[k][0].T
            error *= outputs[k]
            error *= 1 - outputs[k]
    return loss, gradient


def minimise(f: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray, max_iter: int, tol: float) -> np.ndarray:
    """L-BFGS; ends after ``max_iter`` steps, or when ten steps gain less than ``tol`` of the first loss."""
    loss, gradient = f(x)
    losses, steps = [loss], []
    for _ in range(max_iter):
        direction, scales = -gradient, []
        for s, y in reversed(steps):
            scales.append((s @ direction) / (s @ y))
            direction = direction - scales[-1] * y
        if steps:
            s, y = steps[-1]
            direction = direction * ((s @ y) / (y @ y))
        for (s, y), scale in zip(steps, reversed(scales)):
            direction = direction + (scale - (y @ direction) / (s @ y)) * s
        slope = gradient @ direction
        if not slope < 0:
            break
        # Shorten steps that gain too little, lengthen those after which the slope is still steep.
        low, high, length = 0.0, np.inf, 1.0 if steps else 1 / np.linalg.norm(gradient)
        for _ in range(TRIES_PER_STEP):
            new_loss, new_gradient = f(x + length * direction)
            if not new_loss <= loss + 1e-4 * length * slope:
                high = length
            elif new_gradient @ direction < 0.9 * slope:
                low = length
            else:
                break
            length = (low + high) / 2 if np.isfinite(high) else 2 * low
        if not new_loss < loss:
            break
        change = new_gradient - gradient
        if change @ direction > 0:
            steps = [*steps, (length * direction, change)][-REMEMBERED_STEPS:]
        x, loss, gradient = x + length * direction, new_loss, new_gradient
        losses.append(loss)
        if len(losses) > 10 and losses[-11] - loss <= tol * losses[0]:
            break
    return x


@dataclass
class NetworkTrainer:
    """``fit`` returns the model that ``settings`` describe."""

    settings: MultilayerPerceptronClassifier

    def fit(self, data: DataFrame) -> MultilayerPerceptronClassificationModel:
        s = self.settings
        layers, spark = s.getLayers(), data.sparkSession
        # Without steps, MLlib returns the weights it starts from; one empty row satisfies it.
        no_steps = {s.maxIter: 0}
        row = spark.createDataFrame([(0.0, Vectors.sparse(layers[0], []))], [s.getLabelCol(), s.getFeaturesCol()])
        start = s.fit(row, no_steps).weights.toArray()
        x = vector_to_array(s.getFeaturesCol(), "float32").alias("x")
        # Every core gets as many rows as the others, and the number of sums does not grow with the rows.
        data = data.select(F.col(s.getLabelCol()).cast("int").alias("label"), x).repartition(2 * spark.sparkContext.defaultParallelism)
        data = data.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            weights = minimise(lambda w: _mean_loss(data, layers, w), start, s.getMaxIter(), s.getTol())
        finally:
            data.unpersist()
        model = s.fit(row, no_steps | {s.initialWeights: Vectors.dense(weights)})
        model.clear(model.initialWeights)
        return model._set(maxIter=s.getMaxIter())


def _mean_loss(data: DataFrame, layers: Sequence[int], weights: np.ndarray) -> tuple[float, np.ndarray]:
    """Mean loss over all rows and its gradient."""
    narrow = weights.astype(np.float32)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, loss, gradient = 0, 0.0, np.zeros(len(narrow))
        for batch in batches:
            label = batch.column("label").to_numpy()
            x = batch.column("x").flatten().to_numpy().reshape(len(label), layers[0])
            for at in range(0, len(label), ROWS_AT_ONCE):
                part = slice(at, at + ROWS_AT_ONCE)
                more, slope = loss_and_gradient(narrow, layers, x[part], label[part])
                loss, gradient = loss + more, gradient + slope
            n += len(label)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([loss]), pa.array([gradient.tobytes()])], ["n", "loss", "gradient"])

    sums = data.mapInArrow(add_up, "n long, loss double, gradient binary").collect()
    n = sum(r["n"] for r in sums)
    gradient = sum((np.frombuffer(r["gradient"]) for r in sums), np.zeros(len(weights)))
    return sum(r["loss"] for r in sums) / max(n, 1), gradient / max(n, 1)
