"""Custom model families trained data-parallel on Spark, scored in Arrow batches.

* KernelRegressor: epsilon-insensitive regression on random Fourier features of an RBF kernel
  (Rahimi and Recht, 2007) or on the raw scaled inputs, by reweighted least squares. The loss grows
  only linearly, so single extreme rows pull little and none has to be left out.
* NetworkRegressor: two hidden layers of rectified-linear units and one output, RMSE loss, Adam on
  the gradient of all training rows. An inner validation part of the training rows (never the holdout) ends
  the training, and the best weights are kept. Large tables are learned from in blocks at the same time,
  from common weights; every few epochs the weights found are averaged (McMahan et al., 2017). A block's
  weights move after each chunk of its rows, so that large tables need fewer epochs.

Both need nothing but sums over blocks at each step. The kernel's sums are the same for any blocks, and the
network's blocks depend on the rows alone, so neither result depends on how the rows are partitioned, up to
rounding. Blocks are NumPy arrays on the executors; if all rows fit in one, its task takes all steps at once.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Block = tuple[np.ndarray, np.ndarray, np.ndarray]  # inputs, labels, whether a row is for inner validation
Summed = Callable[[Callable[[Block], np.ndarray]], np.ndarray]

SHARD_ROWS = 32_768  # about as many rows does a network's block hold
CHUNK_ROWS = 1_024  # as many rows at a time stay in the processor's cache; large tables take a step after each
SHARED_EVERY = 10  # epochs after which blocks share what they learned


class LayeredModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``prediction``: scaled inputs passed through layers of weights, bias and activation.

    The arrays are a parameter (JSON), so the model saves and loads with its pipeline.
    """

    network = Param(Params._dummy(), "network", "mean, sd and layers as JSON", typeConverter=TypeConverters.toString)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        spec = json.loads(self.getOrDefault(self.network))
        mean, sd = np.array(spec["mean"]), np.array(spec["sd"])
        layers = [(np.array(w), np.array(b), kind) for w, b, kind in spec["layers"]]

        def score(features: pd.Series) -> pd.Series:
            if not len(features):
                return pd.Series([], dtype=float)
            x = (np.stack(features.to_numpy()) - mean) / sd
            for w, b, kind in layers:
                x = x @ w + b
                x = np.cos(x) if kind == "cos" else np.maximum(x, 0) if kind == "relu" else x
            return pd.Series(x.ravel())

        return dataset.withColumn("prediction", F.pandas_udf(score, "double")(vector_to_array("features")))


def _layered(scale: np.ndarray, layers) -> LayeredModel:
    spec = {"mean": scale[0].tolist(), "sd": scale[1].tolist(),
            "layers": [(np.asarray(w).tolist(), np.asarray(b).tolist(), kind) for w, b, kind in layers]}
    return LayeredModel()._set(network=json.dumps(spec))


def _to_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            yield pd.DataFrame({"x": [np.stack(batch["x"].to_numpy()).astype(float).tobytes()],
                                "y": [batch["y"].to_numpy(float).tobytes()], "held": [batch["held"].to_numpy(bool).tobytes()]})


def _from_block(row) -> Block:
    y = np.frombuffer(row["y"])
    return np.frombuffer(row["x"]).reshape(len(y), -1), y, np.frombuffer(row["held"], bool)


def _to_one_block(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held = list(batches)
    return _to_blocks([pd.concat(held)] if held else [])


def _train_on_sums(dataset: DataFrame, label: str, steps: Callable[[Summed], object], held_share: int = 0, seed: int = 42):
    """Run ``steps(summed)``, where ``summed(f)`` adds up the array ``f(block)`` over all rows.

    With ``held_share``, one row in so many is marked for inner validation, by a hash of its row id. Rows are
    then dealt to blocks of about ``SHARD_ROWS`` and put in order by a hash, those for validation last.
    """
    held = F.pmod(F.xxhash64(F.lit(seed), "row_id"), F.lit(held_share)) == 0 if held_share else F.lit(False)
    rows = dataset.where(F.col(label).isNotNull()).select(
        "row_id", vector_to_array("features").alias("x"), F.col(label).cast("double").alias("y"), held.alias("held"))
    if held_share:
        place = F.xxhash64(F.lit(seed), "row_id", "y", "x")
        shards = -(-rows.count() // SHARD_ROWS) or 1
        rows = rows.withColumn("place", place).repartition(shards, "place").sortWithinPartitions("held", "place")
    # executors that are lost only cost the blocks they held; Spark makes those again from the training rows
    blocks = (rows.select("x", "y", "held").mapInPandas(_to_one_block if held_share else _to_blocks, "x binary, y binary, held binary")
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        if blocks.count() == 1:
            return blocks.rdd.map(_from_block).map(lambda block: steps(lambda f: f(block))).first()
        arrays = blocks.rdd.map(_from_block)
        return steps(lambda f: arrays.map(f).treeReduce(np.add))
    finally:
        blocks.unpersist()


def _scale(summed: Summed) -> np.ndarray:
    """Mean and population deviation (0 taken as 1) of each input, then of the label, as two rows."""
    def moments(block: Block) -> np.ndarray:
        columns = np.column_stack(block[:2])
        return np.stack([np.full(columns.shape[1], len(columns)), columns.sum(0), (columns ** 2).sum(0)])

    n, total, squares = summed(moments)
    sd = np.sqrt(np.maximum(squares / n - (total / n) ** 2, 0.0))
    return np.stack([total / n, np.where(sd > 1e-12, sd, 1.0)])


def _kernel_steps(p: dict) -> Callable[[Summed], tuple]:
    def steps(summed: Summed) -> tuple:
        scale = _scale(summed)
        width, epsilon = scale.shape[1] - 1, float(p["epsilon"])
        projection = None
        if p["kernel"] == "rbf":
            rng = np.random.default_rng(int(p["seed"]))
            gamma = p["gamma"] or 1.0 / width
            projection = (rng.normal(0.0, math.sqrt(2.0 * gamma), (width, int(p["components"]))),
                          rng.uniform(0.0, 2 * math.pi, int(p["components"])))

        def inputs(block: Block) -> tuple[np.ndarray, np.ndarray]:
            x = (block[0] - scale[0, :-1]) / scale[1, :-1]
            if projection:
                x = math.sqrt(2.0 / len(projection[1])) * np.cos(x @ projection[0] + projection[1])
            return np.column_stack([x, np.ones(len(x))]), (block[1] - scale[0, -1]) / scale[1, -1]

        def equations(block: Block) -> np.ndarray:
            """Normal equations of the quadratic that touches the loss at the present weights.

            max(|r| - e, 0) is half of |r - e| + |r + e|, less e; each of the two is bounded by a parabola.
            """
            z, y = inputs(block)
            r = y - z @ weights
            above, below = 1 / np.maximum(np.abs(r - epsilon), 1e-3), 1 / np.maximum(np.abs(r + epsilon), 1e-3)
            pull = above + below
            aim = y - epsilon * (above - below) / pull
            return (z * pull[:, None]).T @ np.column_stack([z, aim])

        size = (len(projection[1]) if projection else width) + 1
        weights = np.zeros(size)
        penalty = np.eye(size) * 2 / float(p["C"])
        penalty[-1, -1] = 0.0
        for _ in range(int(p["steps"])):
            sums = summed(equations)
            before, weights = weights, np.linalg.lstsq(sums[:, :-1] + penalty, sums[:, -1], rcond=None)[0]
            if np.abs(weights - before).max() < 1e-4 * max(1.0, np.abs(weights).max()):
                break
        return scale, projection, weights

    return steps


class KernelRegressor(Estimator):
    """``epsilon`` counts in deviations of the label, so it means the same for a ratio and for hours."""

    def __init__(self, label: str, params: dict):
        super().__init__()
        self.label = label
        self.params_ = params

    def _fit(self, dataset: DataFrame) -> LayeredModel:
        scale, projection, weights = _train_on_sums(dataset, self.label, _kernel_steps(self.params_))
        mean, sd = scale[:, -1]
        last, bias = weights[:-1, None] * sd, weights[-1:] * sd + mean
        if not projection:
            return _layered(scale[:, :-1], [(last, bias, "linear")])
        return _layered(scale[:, :-1], [(*projection, "cos"), (last * math.sqrt(2.0 / len(projection[1])), bias, "linear")])


def _layers(flat: np.ndarray, width: int, hidden: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Views of the flat weights as (weights, bias) of the three layers."""
    out, at = [], 0
    for rows, columns in ((width, hidden), (hidden, hidden), (hidden, 1)):
        out.append((flat[at:at + rows * columns].reshape(rows, columns), flat[at + rows * columns:at + (rows + 1) * columns]))
        at += (rows + 1) * columns
    return out


def _network_steps(p: dict) -> Callable[[Summed], tuple]:
    def steps(summed: Summed) -> tuple:
        scale = _scale(summed)
        width, hidden = scale.shape[1] - 1, int(p["hidden"])
        rng = np.random.default_rng(int(p["seed"]))
        flat = np.zeros((width + 1) * hidden + (hidden + 1) * hidden + hidden + 1)
        for w, _ in _layers(flat, width, hidden)[:2]:  # the last layer starts at the mean of the label
            w[...] = rng.normal(0, math.sqrt(2.0 / len(w)), w.shape)
        alone = summed(lambda block: np.ones(1))[0] == 1
        every = 1 if alone else SHARED_EVERY
        kind = np.float64 if alone else np.float32  # single precision halves the time of large tables

        def errors(block: Block, part: slice, weights: np.ndarray) -> tuple[np.ndarray, ...]:
            """What the layers take in for some rows of a block, then the errors of the output."""
            x = ((block[0][part] - scale[0, :-1]) / scale[1, :-1]).astype(kind)
            (w1, b1), (w2, b2), (w3, b3) = _layers(weights, width, hidden)
            first = np.maximum(x @ w1 + b1, 0)
            second = np.maximum(first @ w2 + b2, 0)
            return x, first, second, (second @ w3 + b3).ravel() - ((block[1][part] - scale[0, -1]) / scale[1, -1]).astype(kind)

        def learn(block: Block) -> np.ndarray:
            """Squared error and rows, for training and for inner validation, then the new state times the former rows."""
            many = int((~block[2]).sum())
            off = errors(block, slice(many, None), state[0].astype(kind))[-1].astype(float)
            weights, slope, curve = new = state.astype(kind)
            squares, chunks = 0.0, [slice(low, min(low + CHUNK_ROWS, many)) for low in range(0, many, CHUNK_ROWS)]
            turns = [chunks] if alone else [[chunk] for chunk in chunks]  # the chunks before each step
            _, (w2, _), (w3, _) = _layers(weights, width, hidden)  # views, which follow the steps
            for step in range(epoch * len(turns), (epoch + epochs) * len(turns) if many else 0):
                turn = turns[step % len(turns)]
                squares = 0.0 if turn is turns[0] else squares
                error, rows, g = 0.0, turn[-1].stop - turn[0].start, np.zeros_like(weights)
                for chunk in turn:
                    x, first, second, r = errors(block, chunk, weights)
                    middle = r[:, None] * w3.ravel() * (second > 0)
                    below = (middle @ w2.T) * (first > 0)
                    g += np.concatenate([part for a, b in ((x, below), (first, middle), (second, r[:, None]))
                                         for part in ((a.T @ b).ravel(), np.ones(len(b), kind) @ b)])
                    error += float(r @ r)
                squares += error
                g /= rows * max(math.sqrt(error / rows), 1e-6)
                slope += 0.1 * (g - slope)
                curve += 0.001 * (g * g - curve)
                weights -= float(p["rate"]) * slope / (1 - 0.9 ** (step + 1)) / (np.sqrt(curve / (1 - 0.999 ** (step + 1))) + 1e-8)
            return np.concatenate([[squares, many, off @ off, len(off)], many * new.ravel().astype(float)])

        # weights, with the running means of their gradient and of its square
        state = np.stack([flat, np.zeros_like(flat), np.zeros_like(flat)])
        best, least, stall = flat, math.inf, 0
        for epoch in range(0, int(p["epochs"]), every):
            epochs = min(every, int(p["epochs"]) - epoch)
            sums = summed(learn)
            # a table too small for an inner validation part is watched on its training rows
            watched = sums[2] / sums[3] if sums[3] else sums[0] / max(sums[1], 1)
            if watched < least - 1e-12:
                best, least, stall = state[0], watched, 0
            else:
                stall += every
            if stall >= int(p["patience"]) or not sums[1]:
                break
            state = (sums[4:] / sums[1]).reshape(state.shape)
        return scale, best

    return steps


class NetworkRegressor(Estimator):
    """Needs the columns ``row_id``, ``features`` and the label."""

    def __init__(self, label: str, params: dict):
        super().__init__()
        self.label = label
        self.params_ = params

    def _fit(self, dataset: DataFrame) -> LayeredModel:
        p = self.params_
        scale, flat = _train_on_sums(dataset, self.label, _network_steps(p), held_share=10, seed=int(p["seed"]))
        first, second, (w, b) = _layers(flat, scale.shape[1] - 1, int(p["hidden"]))
        mean, sd = scale[:, -1]
        return _layered(scale[:, :-1], [(*first, "relu"), (*second, "relu"), (w * sd, b * sd + mean, "linear")])
