"""Model estimators.

* ``fit_logistic`` fits penalised logistic models, any number of them in the same passes over the rows;
  ``Logistic`` is the estimator for one. The penalty is stated as ``C``, the weight of the summed loss.
* ``forest`` builds a seeded ``RandomForestClassifier`` from settings stated the usual way
  (minimum split and leaf sizes, features per split as ``sqrt``/``log2``/``all``).
* ``tree_prefix_accuracy`` scores the first ``t`` trees of one fitted forest for several ``t``
  at once, so a search over tree counts fits only its largest forest.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.functions.columns import col
from keelson.operators.learned import Learned


def linear_score(weights: Sequence[float], inputs: Sequence[str]) -> Column:
    """Intercept plus the weighted sum of ``inputs``; ``weights`` starts with the intercept."""
    score = F.lit(float(weights[0]))
    for w, c in zip(weights[1:], inputs):
        score = score + F.lit(float(w)) * col(c)
    return score


def fit_logistic(rows: DataFrame, inputs: Sequence[str], label: str, settings: Sequence[tuple[float, int | None]],
                 fold: str | None = None, rounds: int = 50) -> list[list[float]]:
    """Weights (intercept first) that minimise ``C * sum(log-loss) + |w|^2 / 2``, the intercept free, for each
    ``(C, left out)`` of ``settings``; rows whose ``fold`` is the one left out take no part.

    All models take their Newton steps together: one pass over ``rows`` sums loss, slope and curvature of every
    model, so a search costs little more than a single fit, and only those sums reach the driver. A step that
    raises a model's loss is halved. Keep ``rows`` materialised.
    """
    k, m = len(inputs) + 1, len(settings)
    C = np.array([c for c, _ in settings])
    left_out = [-1 if f is None else f for _, f in settings]
    data = rows.select(col(label).cast("double").alias("y"), (col(fold) if fold else F.lit(-2)).cast("int").alias("fold"),
                       *(col(c).cast("double").alias(f"x{i}") for i, c in enumerate(inputs)))

    def sums(weights, active):
        def run(batches):
            total = np.zeros((len(active), 1 + k + k * k))
            for batch in batches:
                y, folds, *x = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
                x = np.column_stack([np.ones(len(y)), *x])
                for i, model in enumerate(active):
                    z, used = x @ weights[model], folds != left_out[model]
                    p = 1 / (1 + np.exp(-np.clip(z, -700, 700)))
                    total[i, 0] += (np.logaddexp(0, z) - y * z)[used].sum()
                    total[i, 1: k + 1] += ((p - y) * used) @ x
                    total[i, k + 1:] += (x.T @ (x * (p * (1 - p) * used)[:, None])).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

        found = data.mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value")).collect()
        out = np.zeros(len(active) * (1 + k + k * k))
        for place, value in found:
            out[place] = value
        return out.reshape(len(active), -1)

    free = np.array([0.0] + [1.0] * (k - 1))
    at, step, best, active = np.zeros((m, k)), np.zeros((m, k)), np.full(m, np.inf), list(range(m))
    for _ in range(rounds):
        going = []
        for i, total in zip(active, sums(at + step, active)):
            tried = at[i] + step[i]
            loss = C[i] * total[0] + (tried[1:] ** 2).sum() / 2
            if loss > best[i] * (1 + 1e-12):
                step[i] /= 2
                going.append(i)
                continue
            slope = C[i] * total[1: k + 1] + free * tried
            curve = C[i] * total[k + 1:].reshape(k, k) + np.diag(free + 1e-12)
            at[i], best[i], step[i] = tried, loss, -np.linalg.solve(curve, slope)
            if -slope @ step[i] > 1e-13 * max(loss, 1.0):
                going.append(i)
        active = going
        if not active:
            break
    return at.tolist()


class _LogisticParams(Params):
    inputCols = Param(Params._dummy(), "inputCols", "feature columns", typeConverter=TypeConverters.toListString)
    labelCol = Param(Params._dummy(), "labelCol", "label column", typeConverter=TypeConverters.toString)
    C = Param(Params._dummy(), "C", "inverse regularisation strength", typeConverter=TypeConverters.toFloat)


class LogisticModel(Model, _LogisticParams, Learned):
    """Adds ``probability`` of the label being true, and ``prediction`` as 0 or 1, with column expressions."""

    def __init__(self, inputs: Sequence[str] = (), weights: Sequence[float] = (0.0,)):
        super().__init__()
        self._set(learned={"inputs": list(inputs), "weights": list(weights)})

    @property
    def intercept(self) -> float:
        return self._learned("weights")[0]

    @property
    def coefficients(self) -> dict[str, float]:
        return dict(zip(self._learned("inputs"), self._learned("weights")[1:]))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        score = linear_score(self._learned("weights"), self._learned("inputs"))
        return dataset.withColumns({"probability": 1 / (1 + F.exp(-score)), "prediction": (score > 0).cast("double")})


class Logistic(Estimator, _LogisticParams):
    """L2 logistic regression minimising ``C * sum(log-loss) + |w|^2 / 2`` over named columns."""

    @keyword_only
    def __init__(self, *, inputCols: Sequence[str] = (), labelCol: str = "label", C: float = 1.0):
        super().__init__()
        self._setDefault(inputCols=[], labelCol="label", C=1.0)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> LogisticModel:
        inputs = self.getOrDefault("inputCols")
        weights = fit_logistic(dataset, inputs, self.getOrDefault("labelCol"), [(self.getOrDefault("C"), None)])[0]
        return self._copyValues(LogisticModel(inputs, weights))


def assembler(inputs: Sequence[str], output: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(inputs), outputCol=output, handleInvalid="error")


def features_per_split(strategy: str, n_features: int) -> str:
    """Features tried per split as MLlib's ``featureSubsetStrategy``: ``sqrt`` and ``log2`` are
    rounded down to a count, as in common tree libraries, and ``all`` keeps every feature."""
    if strategy == "sqrt":
        return str(max(1, int(math.sqrt(n_features))))
    if strategy == "log2":
        return str(max(1, int(math.log2(n_features))))
    if strategy in ("all", "None", None):
        return "all"
    return strategy


def min_instances(min_split: int, min_leaf: int) -> int:
    """MLlib bounds only the leaf size; a node of at least ``min_split`` rows is guaranteed by
    requiring both children to hold ``ceil(min_split / 2)``, which is the stricter of the two."""
    return max(int(min_leaf), int(math.ceil(min_split / 2)))


UNLIMITED_DEPTH = 30  # MLlib's deepest tree


def forest(n_trees: int, max_depth: int | None, min_split: int = 2, min_leaf: int = 1,
           max_features: str = "sqrt", n_features: int = 1, seed: int = 42,
           features_col: str = "features", label_col: str = "label", max_bins: int = 32) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol=features_col, labelCol=label_col, numTrees=int(n_trees),
        maxDepth=UNLIMITED_DEPTH if max_depth is None else int(max_depth),
        minInstancesPerNode=min_instances(min_split, min_leaf),
        featureSubsetStrategy=features_per_split(max_features, n_features),
        seed=seed, maxBins=max_bins, cacheNodeIds=True, checkpointInterval=10)


def tree_prefix_accuracy(model: RandomForestClassificationModel, scored: DataFrame,
                         counts: Sequence[int], label_col: str = "label",
                         features_col: str = "features") -> DataFrame:
    """Accuracy of the forest made of the first ``t`` trees, for each ``t`` in ``counts``, in
    one pass over ``scored``.

    Each tree's class-probability vector is computed by Spark (one projection per tree); the
    prefix forests vote by the running sum of those vectors, as the full forest does.
    """
    trees = model.trees[: max(counts)]
    cols = [F.col(f"`{label_col}`").cast("double").alias("__y")]
    df = scored.select(F.col(f"`{label_col}`"), F.col(f"`{features_col}`"))
    for i, tree in enumerate(trees):
        t = tree.copy()
        t.setFeaturesCol(features_col).setProbabilityCol(f"__p{i}").setPredictionCol(f"__c{i}") \
            .setRawPredictionCol(f"__raw{i}")
        df = t.transform(df).drop(f"__c{i}", f"__raw{i}")
        df = df.withColumn(f"__p{i}", vector_to_array(F.col(f"__p{i}"))[1] - vector_to_array(F.col(f"__p{i}"))[0])
    wanted = sorted(set(int(c) for c in counts))
    running = None
    hits = []
    for i in range(len(trees)):
        running = F.col(f"__p{i}") if running is None else running + F.col(f"__p{i}")
        if i + 1 in wanted:
            vote = F.when(running > 0, 1.0).otherwise(0.0)
            hits.append(F.avg((vote == F.col("__y")).cast("double")).alias(f"t{i + 1}"))
    one = df.select(*cols, *[F.col(f"__p{i}") for i in range(len(trees))]).agg(*hits)
    return one.select(F.explode(F.array(*[
        F.struct(F.lit(t).alias("n_trees"), F.col(f"t{t}").alias("accuracy")) for t in wanted
    ])).alias("r")).select("r.*")
