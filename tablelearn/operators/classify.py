"""Fitted classification workflows: assemble -> index -> (binarize) -> classify -> decode.

``fit_workflow`` learns the label vocabulary, fits the classifier and returns one
``PipelineModel`` that carries every step, vocabulary included, so it can be saved, reloaded
and applied anywhere.  Trees are MLlib's, which aggregate split statistics per level across the
cluster.  The weights of a multilayer perceptron come from ``operators.perceptron``, which
aggregates gradients per iteration, and go into MLlib's model.  Only the model travels to the driver.

Two ways to apply a fitted workflow:

* ``score`` keeps the label-indexing step, so rows whose label is null or unseen in training
  are skipped; use it for evaluation.
* ``score_unlabeled`` applies the same fitted stages without the indexer, so every row is
  scored whatever its label (or when there is no label column at all).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import keyword_only
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import Binarizer, IndexToString, SQLTransformer, StringIndexer, StringIndexerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.operators.blocks import matrix_blocks
from tablelearn.operators.features import DEFAULT_THRESHOLD
from tablelearn.operators.perceptron import mean_loss, minimise

SEED = 12345
FEATURES = "features"
BIN_FEATURES = "bin_feature"
INDEXED = "indexedLabel"
PREDICTED_TEXT = "predictedLabel"
NO_CLASS = "-1"


class ArrayToVector(
    Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Pipeline stage turning a numeric array column into an MLlib dense vector (JVM-side)."""

    @keyword_only
    def __init__(self, *, inputCol: str | None = None, outputCol: str | None = None) -> None:
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = self.getOutputCol()
        if out in dataset.columns:
            raise ValueError(f"output column {out!r} already exists")
        values = F.transform(F.col(self.getInputCol()), lambda v: v.cast("double"))
        return dataset.withColumn(out, array_to_vector(values))


@dataclass(frozen=True)
class ClassifierSpec:
    """Which classifier to fit and with which settings."""

    kind: str  # 'tree', 'forest', 'mlp'
    max_depth: int = 30
    num_trees: int = 30
    max_bins: int = 32
    min_instances_per_node: int = 1
    hidden_layers: tuple[int, ...] = (800, 100)
    max_iter: int = 100
    tol: float = 1e-6
    step_size: float = 0.03
    block_size: int = 128
    solver: str = "l-bfgs"
    threshold: float | None = None
    seed: int = SEED
    checkpoint_interval: int = 10
    cache_node_ids: bool = True
    max_memory_mb: int = 256
    extra: dict = field(default_factory=dict)


def tree(max_depth: int = 30, **kw) -> ClassifierSpec:
    return ClassifierSpec("tree", max_depth=max_depth, **kw)


def forest(num_trees: int = 30, max_depth: int = 30, **kw) -> ClassifierSpec:
    return ClassifierSpec("forest", num_trees=num_trees, max_depth=max_depth, **kw)


def mlp(hidden_layers: tuple[int, ...] = (800, 100), max_iter: int = 100, **kw) -> ClassifierSpec:
    return ClassifierSpec("mlp", hidden_layers=tuple(hidden_layers), max_iter=max_iter, **kw)


def mlp_binarized(
    hidden_layers: tuple[int, ...] = (800, 100),
    max_iter: int = 1000,
    tol: float = 1e-7,
    step_size: float = 0.02,
    threshold: float = DEFAULT_THRESHOLD,
    **kw,
) -> ClassifierSpec:
    """The MLP on thresholded features.  ``step_size`` only acts with ``solver='gd'``."""
    return ClassifierSpec(
        "mlp", hidden_layers=tuple(hidden_layers), max_iter=max_iter, tol=tol,
        step_size=step_size, threshold=threshold, **kw,
    )


def _estimator(spec: ClassifierSpec, features_col: str, n_features: int, n_classes: int):
    if spec.kind == "tree":
        return DecisionTreeClassifier(
            featuresCol=features_col, labelCol=INDEXED, maxDepth=spec.max_depth,
            maxBins=spec.max_bins, minInstancesPerNode=spec.min_instances_per_node,
            impurity="gini", seed=spec.seed, checkpointInterval=spec.checkpoint_interval,
            cacheNodeIds=spec.cache_node_ids, maxMemoryInMB=spec.max_memory_mb, **spec.extra,
        )
    if spec.kind == "forest":
        return RandomForestClassifier(
            featuresCol=features_col, labelCol=INDEXED, numTrees=spec.num_trees,
            maxDepth=spec.max_depth, maxBins=spec.max_bins,
            minInstancesPerNode=spec.min_instances_per_node, impurity="gini",
            featureSubsetStrategy="sqrt", bootstrap=True, seed=spec.seed,
            checkpointInterval=spec.checkpoint_interval, cacheNodeIds=spec.cache_node_ids,
            maxMemoryInMB=spec.max_memory_mb, **spec.extra,
        )
    if spec.kind == "mlp":
        layers = [n_features, *spec.hidden_layers, n_classes]
        return MultilayerPerceptronClassifier(
            featuresCol=features_col, labelCol=INDEXED, layers=layers,
            blockSize=spec.block_size, maxIter=spec.max_iter, tol=spec.tol,
            stepSize=spec.step_size, solver=spec.solver, seed=spec.seed, **spec.extra,
        )
    raise ValueError(f"unknown classifier kind {spec.kind!r}")


def fit_perceptron(
    prepared: DataFrame, estimator: MultilayerPerceptronClassifier
) -> MultilayerPerceptronClassificationModel:
    """MLlib's model with the weights that L-BFGS finds on ``prepared`` for the estimator's settings."""
    sizes, seen = estimator.getLayers(), [(0.0, Vectors.dense([0.0] * estimator.getLayers()[0]))]
    one_row = prepared.sparkSession.createDataFrame(seen, [estimator.getLabelCol(), estimator.getFeaturesCol()])
    # without iterations the estimator returns the weights it starts from: drawn by its seed, or given
    start = estimator.copy({estimator.maxIter: 0}).fit(one_row).weights.toArray()
    values = vector_to_array(F.col(estimator.getFeaturesCol()), "float32").alias("values")
    blocks = matrix_blocks(
        prepared.select(values, F.col(estimator.getLabelCol()).alias("class")), "values", "class", estimator.getBlockSize()
    )
    try:
        weights = minimise(mean_loss(blocks, sizes), start, estimator.getMaxIter(), estimator.getTol())
    finally:
        blocks.unpersist()
    given = {estimator.maxIter: 0, estimator.initialWeights: Vectors.dense(weights)}
    return estimator.copy(given).fit(one_row)


def _feature_width(train: DataFrame, pixels: str) -> int:
    """Width of the feature array, read from one row (all rows must share it)."""
    row = train.select(F.size(F.col(pixels)).alias("n")).where(F.col("n") > 0).head()
    if row is None:
        raise ValueError("cannot fit a classifier on an empty table")
    return int(row["n"])


def fit_label_indexer(train: DataFrame, label: str = "label") -> StringIndexerModel:
    """Vocabulary of training labels, most frequent first, ties by label text."""
    return StringIndexer(
        inputCol=label, outputCol=INDEXED, handleInvalid="skip", stringOrderType="frequencyDesc"
    ).fit(train.select(label))


def fit_workflow(
    train: DataFrame, spec: ClassifierSpec, label: str = "label", pixels: str = "pixels",
    report: str | None = None,
) -> PipelineModel:
    """Fit assemble -> index -> (binarize) -> classifier -> decode on ``train``.

    With ``report``, a SQL statement over the scored rows (``__THIS__``) is the last step.

    ``train`` needs the ``pixels`` array and the ``label`` column; other columns are ignored.
    The caller should pass a persisted or freshly read table: the fit makes several passes.
    """
    indexer = fit_label_indexer(train, label)
    if len(indexer.labels) == 1:  # classifiers need a second class, even one without rows
        indexer = StringIndexerModel.from_labels(
            [*indexer.labels, NO_CLASS], inputCol=label, outputCol=INDEXED, handleInvalid="skip"
        )
    n_classes = len(indexer.labels)
    n_features = _feature_width(train, pixels)
    stages: list = [ArrayToVector(inputCol=pixels, outputCol=FEATURES), indexer]
    features_col = FEATURES
    if spec.threshold is not None:
        stages.append(
            Binarizer(inputCol=FEATURES, outputCol=BIN_FEATURES, threshold=float(spec.threshold))
        )
        features_col = BIN_FEATURES
    estimator = _estimator(spec, features_col, n_features, n_classes)
    if spec.kind == "mlp" and spec.solver == "l-bfgs":
        estimator = fit_perceptron(PipelineModel(stages).transform(train.select(label, pixels)), estimator)
    rows = train.select(label, pixels)
    if spec.kind != "mlp":
        # each task of each pass sends the split counts of all its nodes, so more tasks than cores only add to them
        rows = rows.repartition(train.sparkSession.sparkContext.defaultParallelism)
    stages.append(estimator)
    stages.append(
        IndexToString(inputCol="prediction", outputCol=PREDICTED_TEXT, labels=indexer.labels)
    )
    if report is not None:
        stages.append(SQLTransformer(statement=report))
    return Pipeline(stages=stages).fit(rows)


def vocabulary(model: PipelineModel) -> list[str]:
    """The fitted label vocabulary, in class-index order."""
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel):
            return list(stage.labels)
    for stage in model.stages:
        if isinstance(stage, IndexToString):
            return list(stage.getLabels())
    raise ValueError("model has no label vocabulary")


def unlabeled_model(model: PipelineModel) -> PipelineModel:
    """The fitted workflow without its label indexer, for scoring rows with any label."""
    return PipelineModel(
        stages=[s for s in model.stages if not isinstance(s, StringIndexerModel)]
    )


def _outputs(scored: DataFrame, keep: list[str], label_type: str) -> DataFrame:
    return scored.select(
        *keep,
        vector_to_array(F.col("probability")).alias("probability"),
        F.col("prediction").cast("int").alias("prediction"),
        F.col(PREDICTED_TEXT).cast(label_type).alias("predicted_label"),
    )


def score(
    model: PipelineModel, df: DataFrame, keep: list[str] | tuple[str, ...] = ("image_id", "label"),
    label: str = "label", label_type: str = "int",
) -> DataFrame:
    """Apply the fitted workflow; rows with a null or unseen label are skipped.

    Returns ``keep`` columns, ``probability`` (array in vocabulary order), ``prediction`` (class
    index) and ``predicted_label`` (the decoded label, cast back to ``label_type``).
    """
    return _outputs(model.transform(df), list(keep), label_type)


def score_unlabeled(
    model: PipelineModel, df: DataFrame, keep: list[str] | tuple[str, ...] = ("image_id",),
    label_type: str = "int",
) -> DataFrame:
    """Apply the fitted workflow to every row; the label takes no part."""
    return _outputs(unlabeled_model(model).transform(df), list(keep), label_type)
