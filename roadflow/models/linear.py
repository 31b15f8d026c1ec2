"""Multinomial logistic regression that converges in few passes over the data.

MLlib's solver uses only gradients and needs hundreds of passes on highly correlated features such
as lags and rolling means. Here each pass also aggregates the Hessian: in full for the *head* (the
intercept and the most frequent features) and per feature for the sparse *tail*. With no tail this
is Newton's method. Otherwise L-BFGS uses it as the initial Hessian approximation (Nocedal and
Wright, 2006). The choice of head features affects the number of passes, not the optimum.
"""

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.linalg import DenseMatrix, DenseVector, MatrixUDT, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unwrap_udt
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from roadflow.functions.levels import LEVELS
from roadflow.models.blocks import ArrayBlocks, Block
from roadflow.models.saved_form import build_metadata, model_folder

_SUPPORTED_PARAMS = {
    "featuresCol",
    "family",
    "maxIter",
    "regParam",
    "standardization",
    "tol",
}

# A feature's optimal weights sum to 0 over the three levels, so two contrasts describe them.
_CONTRASTS = np.array([[1, 1], [0, -2], [-1, 1]]) / np.sqrt([2, 6])
_CONTRAST_PAIRS = ((0, 0), (0, 1), (1, 1))

# Head features beyond the mean number of entries per row, and a cap that bounds the Hessian size.
_SPARE_HEAD, _MAX_HEAD = 12, 256

_LBFGS_HISTORY_SIZE = 10


class NewtonLogistic(LogisticRegression):
    """Fits MLlib's multinomial model with an L2 penalty on the unstandardised weights."""

    def _fit(self, dataset: DataFrame) -> LogisticRegressionModel:
        unsupported = {
            param.name for param in self.params if self.isSet(param)
        } - _SUPPORTED_PARAMS
        if unsupported or self.getStandardization() or self.getFamily() == "binomial":
            raise ValueError(
                f"use LogisticRegression to standardise or to set {sorted(unsupported)}"
            )
        vectors_df = dataset.select(
            unwrap_udt(self.getFeaturesCol()).alias("vector"), "label"
        )
        weight_indices, head = _get_weight_indices(vectors_df)
        to_block = partial(_to_block, weight_places=weight_indices, head=head)
        with ArrayBlocks(vectors_df, to_block, compressed=True) as blocks:
            weights = _minimise(
                lambda trial: blocks.sum(
                    partial(_compute_loss_terms, weights=trial, head=head)
                ),
                np.zeros((len(weight_indices) + 1, 2)),
                head,
                *map(self.getOrDefault, ("regParam", "maxIter", "tol")),
            )
        return self._as_model(
            dataset.sparkSession, weights[np.r_[0, weight_indices]] @ _CONTRASTS.T
        )

    def _as_model(
        self, spark: SparkSession, weights: np.ndarray
    ) -> LogisticRegressionModel:
        shape = len(LEVELS), len(weights) - 1
        fields = {
            "numClasses": (IntegerType(), shape[0]),
            "numFeatures": (IntegerType(), shape[1]),
            "interceptVector": (VectorUDT(), DenseVector(weights[0])),
            "coefficientMatrix": (
                MatrixUDT(),
                DenseMatrix(*shape, weights[1:].ravel()),
            ),
            "isMultinomial": (BooleanType(), True),
        }
        schema = StructType(
            [StructField(name, dtype) for name, (dtype, _) in fields.items()]
        )
        model_rdd = spark.sparkContext.parallelize(
            [[value for _, value in fields.values()]], 1
        )
        params = {name: self.getOrDefault(name) for name in _SUPPORTED_PARAMS}
        header = build_metadata(
            "classification.LogisticRegressionModel", self.uid, params
        )
        with model_folder(spark, header) as folder:
            spark.createDataFrame(model_rdd, schema).write.parquet(f"{folder}/data")
            return LogisticRegressionModel.load(folder)


def _count_feature_entries(vectors_df: DataFrame) -> np.ndarray:
    """Count all vectors, the sparse vectors, and the vectors with an entry for each feature."""

    def count_entries(batch: pa.RecordBatch) -> Block:
        vectors = batch["vector"]
        num_sparse = np.count_nonzero(vectors.field("type").to_numpy() == 0)
        num_features = vectors[0]["size"].as_py() or len(vectors[0]["values"])
        counts = np.bincount(
            vectors.field("indices").flatten().to_numpy(), minlength=num_features
        )
        return {
            "tally": np.concatenate(
                [[len(vectors), num_sparse], counts + len(vectors) - num_sparse]
            )
        }

    with ArrayBlocks(vectors_df, count_entries, compressed=True) as blocks:
        return blocks.sum(lambda partition: sum(block["tally"] for block in partition))


def _get_weight_indices(vectors_df: DataFrame) -> tuple[np.ndarray, int]:
    """Return each feature's weight index (head features first) and the size of the head."""
    first_row = _count_feature_entries(vectors_df.limit(1))
    (num_rows, _), counts = np.split(
        _count_feature_entries(vectors_df) if first_row[1] else first_row, [2]
    )
    num_frequent = int(
        min(counts.sum() // num_rows + _SPARE_HEAD, len(counts), _MAX_HEAD)
    )
    return (
        np.argsort(-counts, kind="stable").argsort().astype(np.int32) + 1,
        num_frequent + 1,
    )


def _to_block(batch: pa.RecordBatch, weight_places: np.ndarray, head: int) -> Block:
    """Convert a batch to dense ``numbers`` (a row per head weight) and COO entries for the tail."""
    vectors = batch["vector"]
    labels = batch["label"].to_numpy(zero_copy_only=False)
    values = vectors.field("values").flatten().to_numpy(zero_copy_only=False)
    if not (np.isfinite(values).all() and np.isin(labels, range(len(LEVELS))).all()):
        raise ValueError(
            "features must be finite numbers, and labels the codes of levels"
        )
    sizes = vectors.field("values").value_lengths().to_numpy()
    rows = np.arange(len(labels)).repeat(sizes)
    features = np.arange(len(values)) - (sizes.cumsum() - sizes).repeat(sizes)
    is_sparse = (vectors.field("type").to_numpy() == 0).repeat(sizes)
    features[is_sparse] = vectors.field("indices").flatten().to_numpy()
    indices = weight_places.take(features)
    dense = np.zeros((head + 1, len(labels)))
    tail = np.flatnonzero(indices >= head)
    dense[0], dense[np.minimum(indices, head), rows] = 1, values
    tail_entries = {"rows": rows[tail], "places": indices[tail], "values": values[tail]}
    return {"numbers": dense[:-1], "labels": labels.astype(np.uint8), **tail_entries}


def _compute_loss_terms(
    blocks: Iterator[Block], weights: np.ndarray, head: int
) -> np.ndarray:
    """Return the row count, log loss, gradient, and head and tail Hessians as one flat array."""
    count = 0
    loss = 0.0
    gradient = np.zeros((2, len(weights)))
    head_hess = np.zeros((len(_CONTRAST_PAIRS), head, head))
    tail_hess = np.zeros((len(_CONTRAST_PAIRS), len(weights)))
    for block in blocks:
        dense, rows, indices, values = (
            block[n] for n in ("numbers", "rows", "places", "values")
        )
        num_rows = dense.shape[1]
        logits = weights[:head].T @ dense
        for contrast_logits, tail_weights in zip(
            logits, weights.take(indices, axis=0).T, strict=True
        ):
            contrast_logits += np.bincount(rows, tail_weights * values, num_rows)
        logits = _CONTRASTS @ logits
        logits -= logits.max(axis=0)
        exp_logits = np.exp(logits)
        one_hot = block["labels"] == np.arange(len(LEVELS))[:, None]
        probs = exp_logits / exp_logits.sum(axis=0)
        count += num_rows
        loss += np.log(exp_logits.sum(axis=0)).sum() - (logits * one_hot).sum()
        means = _CONTRASTS.T @ probs
        residuals = _CONTRASTS.T @ (probs - one_hot)
        for contrast_gradient, residual in zip(gradient, residuals, strict=True):
            contrast_gradient[:head] += dense @ residual
            np.add.at(contrast_gradient, indices, residual.take(rows) * values)
        for pair, (i, j) in enumerate(_CONTRAST_PAIRS):
            curvature = (_CONTRASTS[:, i] * _CONTRASTS[:, j]) @ probs - means[
                i
            ] * means[j]
            head_hess[pair] += (dense * curvature) @ dense.T
            np.add.at(tail_hess[pair], indices, curvature.take(rows) * values**2)
    return np.concatenate(
        [[count, loss], gradient.T, head_hess, tail_hess[:, head:]], axis=None
    )


def _newton_step(
    gradient: np.ndarray, joint: np.ndarray, single: np.ndarray
) -> np.ndarray:
    """Solve ``H @ x = gradient`` for the head (``joint``) and tail (``single``) Hessian blocks."""
    head, (h00, h01, h11) = joint.shape[1], single
    hessian = np.block([[joint[0], joint[1]], [joint[1], joint[2]]])
    scale = np.sqrt(np.abs(hessian.diagonal())) + 1e-12
    scaled = hessian / np.outer(scale, scale) + 1e-13 * np.eye(len(scale))
    head_step = np.linalg.solve(scaled, gradient[:head].T.ravel() / scale) / scale
    g0, g1 = gradient[head:].T / np.maximum(h00 * h11 - h01**2, 1e-24)
    tail_step = [h11 * g0 - h01 * g1, h00 * g1 - h01 * g0]
    return np.hstack([head_step.reshape(2, head), tail_step]).T


def _lbfgs_direction(
    gradient: np.ndarray,
    precondition: Callable[[np.ndarray], np.ndarray],
    history: Sequence[tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Run the L-BFGS two-loop recursion over the latest (step, gradient change) pairs."""
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(np.vdot(step, gradient) / np.vdot(step, grad_diff))
        gradient = gradient - alphas[-1] * grad_diff
    direction = precondition(gradient)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction += (
            alpha - np.vdot(grad_diff, direction) / np.vdot(step, grad_diff)
        ) * step
    return -direction


def _minimise(
    loss_terms_fn: Callable[[np.ndarray], np.ndarray],
    weights: np.ndarray,
    head: int,
    reg_param: float,
    max_iter: int,
    tolerance: float,
) -> np.ndarray:
    """Minimise the loss until its expected relative decrease is well below ``tolerance``."""

    def evaluate(trial: np.ndarray) -> tuple[float, np.ndarray, Callable]:
        offsets = np.cumsum([2, trial.size, len(_CONTRAST_PAIRS) * head**2])
        (count, loss), gradient, head_hess, tail_hess = np.split(
            loss_terms_fn(trial), offsets
        )
        penalty = count * reg_param * (np.arange(len(trial)) > 0)
        head_hess = head_hess.reshape(-1, head, head)
        tail_hess = tail_hess.reshape(len(_CONTRAST_PAIRS), -1)
        head_hess[::2] += np.diag(penalty[:head])
        tail_hess[::2] += penalty[head:]
        l2_grad = penalty[:, None] * trial
        precondition = partial(_newton_step, joint=head_hess, single=tail_hess)
        return (
            loss + np.vdot(l2_grad, trial) / 2,
            gradient.reshape(-1, 2) + l2_grad,
            precondition,
        )

    history = deque(maxlen=_LBFGS_HISTORY_SIZE if head < len(weights) else 0)
    loss, gradient, precondition = evaluate(weights)
    for _ in range(max_iter):
        step = _lbfgs_direction(gradient, precondition, history)
        while (expected_decrease := -np.vdot(gradient, step)) > tolerance * max(
            loss, 1
        ) / 100:
            new_loss, new_gradient, precondition = evaluate(weights + step)
            if new_loss <= loss - 1e-4 * expected_decrease:
                break
            step /= 3
        else:
            break
        # While the loss falls quickly, so does its curvature, which makes the history stale.
        if new_loss < 0.9 * loss:
            history.clear()
        if np.vdot(step, new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        weights, loss, gradient = weights + step, new_loss, new_gradient
    return weights
