"""Gaussian mixtures over many rows.

The expectation-maximisation goes over all rows hundreds of times. MLlib looks at one row after the other; here the same steps
are taken for thousands of rows at once, by products of small matrices.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import GaussianMixture, GaussianMixtureModel
from pyspark.ml.common import _py2java
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseMatrix, Vectors
from pyspark.sql import DataFrame

EPSILON = np.finfo(float).eps
#: Rows that are worked through at once; what is computed of them stays in a core's cache.
ROWS = 4096


class Mixture(NamedTuple):
    """Weights (k), means (k x d) and covariances (k x d x d)."""

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray


def _densities(mixture: Mixture) -> tuple[np.ndarray, np.ndarray]:
    """The logarithm of each component's greatest weighted density, and d matrices that turn (1, point) into offsets from the means.

    The offsets are in standard deviations. Directions in which a component doesn't vary are left out, as MLlib does.
    """
    k, d = mixture.means.shape
    heights, roots = np.empty(k), np.zeros((d, k, d + 1))
    for j, (weight, mean, covariance) in enumerate(zip(*mixture)):
        values, vectors = np.linalg.eigh(covariance)
        varies = values > EPSILON * values.max() * d
        root = np.where(varies, vectors / np.sqrt(np.where(varies, values, 1)), 0)
        heights[j] = np.log(weight) - 0.5 * (d * np.log(2 * np.pi) + np.log(values[varies]).sum())
        roots[:, j, 0], roots[:, j, 1:] = -mean @ root, root.T
    return heights, roots


def point_sums(points: np.ndarray, mixture: Mixture) -> np.ndarray:
    """What a step needs to know of some points.

    The first row holds their log-likelihood; then each component has a row with its share of the points, of their sum and of
    the sum of their products.
    """
    k, d = mixture.means.shape
    heights, roots = _densities(mixture)
    sums = np.zeros((k + 1, 1 + d + d * d))
    for start in range(0, len(points), ROWS):
        some = points[start:start + ROWS].T
        terms = np.empty((1 + d + d * d, some.shape[1]))
        terms[0], terms[1:d + 1] = 1, some
        np.multiply(terms[1:d + 1, None], terms[None, 1:d + 1], out=terms[d + 1:].reshape(d, d, -1))
        distances = sum(np.square(root @ terms[:d + 1]) for root in roots)
        shares = np.exp(heights[:, None] - 0.5 * distances) + EPSILON
        total = shares.sum(axis=0)
        shares /= total
        sums[0, 0] += np.log(total).sum()
        sums[1:] += shares @ terms.T
    return sums


def _step(blocks: DataFrame, mixture: Mixture) -> tuple[float, Mixture]:
    """The log-likelihood of a mixture over all rows, and the mixture after one step."""
    k, d = mixture.means.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = sum(point_sums(np.frombuffer(block.as_buffer()).reshape(-1, d), mixture) for block in batch.column(0))
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict({"sums": [sums.ravel().tolist()]})

    # A row of sums stands for thousands of blocks.
    sums = np.sum([row["sums"] for row in blocks.mapInArrow(add, "sums array<double>").collect()], axis=0).reshape(k + 1, -1)
    weights = sums[1:, 0]
    means, products = np.split(sums[1:, 1:] / weights[:, None], [d], axis=1)
    covariances = products.reshape(k, d, d) - means[:, :, None] * means[:, None, :]
    return float(sums[0, 0]), Mixture(weights / weights.sum(), means, covariances)


def _blocks(points: DataFrame) -> DataFrame:
    """The arrays of a column, packed: a row for many of them, and a part for each core."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict({"block": [batch.column(0).flatten().to_numpy().tobytes()]})

    return points.mapInArrow(pack, "block binary").coalesce(points.sparkSession.sparkContext.defaultParallelism)


class LargeGaussianMixture(GaussianMixture):
    """MLlib's mixture with the same parameters, start, steps, end and model, for many rows. All rows weigh the same."""

    def _fit(self, dataset: DataFrame) -> GaussianMixtureModel:
        start = self._copyValues(GaussianMixture()).setMaxIter(1).fit(dataset)
        mixture = Mixture(np.array(start.weights), np.array([g.mean.toArray() for g in start.gaussians]),
                          np.array([g.cov.toArray() for g in start.gaussians]))
        likelihood = start.summary.logLikelihood
        blocks = _blocks(dataset.select(vector_to_array(self.getFeaturesCol()))).persist()
        for _ in range(self.getMaxIter() - 1):
            before = likelihood
            likelihood, mixture = _step(blocks, mixture)
            if abs(likelihood - before) <= self.getTol():
                break
        blocks.unpersist()
        return self._copyValues(_model(dataset, start.uid, mixture))


def _model(dataset: DataFrame, uid: str, mixture: Mixture) -> GaussianMixtureModel:
    """MLlib's model of a mixture, which scores and is saved like any other."""
    context = dataset.sparkSession.sparkContext
    ml, (k, d) = context._jvm.org.apache.spark.ml, mixture.means.shape
    gaussian = ml.stat.distribution.MultivariateGaussian
    weights, gaussians = context._gateway.new_array(context._jvm.double, k), context._gateway.new_array(gaussian, k)
    for j, (weight, mean, covariance) in enumerate(zip(*mixture)):
        weights[j] = float(weight)
        gaussians[j] = gaussian(_py2java(context, Vectors.dense(mean)), _py2java(context, DenseMatrix(d, d, covariance.ravel())))
    return GaussianMixtureModel(ml.clustering.GaussianMixtureModel(uid, weights, gaussians))
