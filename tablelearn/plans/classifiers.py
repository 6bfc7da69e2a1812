"""Digit classification jobs: fit, score, evaluate, compare, save and reload.

Each job cleans the deliveries once (``plans.images.prepare_images``, which writes the clean
and quarantine tables), trains on the written clean table and evaluates on it.  The tree and
forest train on the repeatable 20% key sample of clean images; the perceptrons use every
clean image.  Scored rows are written once per job and every report reads that table, so the
model is applied exactly once.
"""

from __future__ import annotations

import hashlib

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tablelearn.functions.predictions import stand_in_prediction
from tablelearn.operators import classify as clf
from tablelearn.operators import evaluate as ev
from tablelearn.operators import images as img
from tablelearn.operators.sampling import sample_split
from tablelearn.operators.tables import sql_stage as run_sql_stage
from tablelearn.plans.images import SAMPLE_FRACTION, PreparedImages, clean_status, prepare_images
from tablelearn.session import fixed_folder, run_folder
from tablelearn.sources.folder import table_path
from tablelearn.sources.images import read_images

# Classifier settings of the four digit workflows.
WORKFLOWS: dict[str, tuple[clf.ClassifierSpec, bool]] = {
    "tree": (clf.tree(max_depth=30), True),
    "forest": (clf.forest(num_trees=30, max_depth=30), True),
    "mlp": (clf.mlp(hidden_layers=(800, 100), max_iter=100), False),
    "mlp_binarized": (clf.mlp_binarized(hidden_layers=(800, 100), max_iter=1000), False),
}


def train_test(prepared: PreparedImages, sampled: bool) -> tuple[DataFrame, DataFrame]:
    """Clean training and test images, optionally the 20% key samples."""
    clean = prepared.clean
    train = clean.where(F.col("split") == "train")
    test = clean.where(F.col("split") == "test")
    if sampled:
        train = sample_split(train, SAMPLE_FRACTION)
        test = sample_split(test, SAMPLE_FRACTION)
    return train, test


@dataclass
class WorkflowRun:
    model: PipelineModel
    train: DataFrame
    test: DataFrame
    scored: DataFrame  # written (image_id, label, probability, prediction, predicted_label)
    folder: str


def run_workflow(
    spark: SparkSession, folder: str, name: str, spec: clf.ClassifierSpec | None = None,
    sampled: bool | None = None, out: str | None = None, check_all: bool = False,
) -> WorkflowRun:
    """Clean, fit workflow ``name`` and score its test rows; scored rows are written.

    Sampled workflows clean only the sampled images.  With ``check_all`` the verdicts and the
    quarantine cover every image, but still only the sampled ones keep their pixels.
    """
    default_spec, default_sampled = WORKFLOWS[name]
    spec = spec or default_spec
    sampled = default_sampled if sampled is None else sampled
    out = out or run_folder(spark, f"workflow_{name}")
    key_fraction = SAMPLE_FRACTION if sampled else None
    prepared = prepare_images(spark, folder, out, key_fraction, check_all)
    train, test = train_test(prepared, sampled)
    model = clf.fit_workflow(train, spec)
    clf.score(model, test).write.mode("overwrite").parquet(f"{out}/scored")
    scored = spark.read.parquet(f"{out}/scored")
    return WorkflowRun(model, train, test, scored, out)


def predictions(spark: SparkSession, folder: str, name: str) -> DataFrame:
    run = run_workflow(spark, folder, name)
    return run.scored.select("image_id", "label", "predicted_label")


def decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Depth-30 tree on the sampled clean scans: (image_id, label, predicted_label)."""
    return predictions(spark, folder, "tree")


def random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """30-tree forest on the sampled clean scans: (image_id, label, predicted_label)."""
    return predictions(spark, folder, "forest")


def mlp(spark: SparkSession, folder: str) -> DataFrame:
    """800-100 perceptron on raw pixels of all clean scans."""
    return predictions(spark, folder, "mlp")


def mlp_binarized(spark: SparkSession, folder: str) -> DataFrame:
    """800-100 perceptron on pixels thresholded at 127.5, up to 1,000 iterations."""
    return predictions(spark, folder, "mlp_binarized")


def score(spark: SparkSession, folder: str) -> DataFrame:
    """Tree workflow applied to the sampled clean test scans, with class probabilities."""
    run = run_workflow(spark, folder, "tree")
    return run.scored.select("image_id", "label", "probability", "prediction", "predicted_label")


def score_unlabeled(spark: SparkSession, folder: str) -> DataFrame:
    """Every current test scan with usable pixels, any label, scored by the tree workflow."""
    run = run_workflow(spark, folder, "tree")
    test = img.scorable(img.current_images(read_images(spark, table_path(folder, "digit_test"))))
    return clf.score_unlabeled(run.model, test).select("image_id", "predicted_label")


def fit_workflow(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the tree workflow on the sampled clean training scans and describe its stages.

    One row per fitted stage: position, stage class, input and output columns, and the
    vocabulary the stage carries (for the indexer and decoder).
    """
    out = run_folder(spark, "fit_workflow")
    train = read_images(spark, table_path(folder, "digit_train")).withColumn("split", F.lit("train"))
    # the sample depends on the key alone, so taking it first keeps other pixels out of the shuffle
    sampled = sample_split(train, SAMPLE_FRACTION)
    img.clean(img.current_images(sampled)).write.mode("overwrite").parquet(f"{out}/clean")
    model = clf.fit_workflow(spark.read.parquet(f"{out}/clean"), WORKFLOWS["tree"][0])
    rows = []
    for i, stage in enumerate(model.stages):
        params = {p.name: stage.getOrDefault(p) for p in stage.params if stage.isDefined(p)}
        labels = params.get("labels")
        if labels is None and isinstance(stage, StringIndexerModel):
            labels = stage.labels
        rows.append(
            (
                i,
                type(stage).__name__,
                str(params.get("inputCol", params.get("featuresCol", ""))),
                str(params.get("outputCol", params.get("predictionCol", ""))),
                ",".join(labels) if labels else None,
            )
        )
    schema = StructType(
        [
            StructField("position", IntegerType(), False),
            StructField("stage", StringType(), False),
            StructField("input_col", StringType(), True),
            StructField("output_col", StringType(), True),
            StructField("vocabulary", StringType(), True),
        ]
    )
    return spark.createDataFrame(rows, schema)


@dataclass
class JobReport:
    confusion: DataFrame  # (label, scored, correct, pred_0 .. pred_9), ordered by label
    counts: DataFrame  # (split, rows) of training and test images used
    accuracy: DataFrame  # evaluated, skipped, scored, correct, accuracy_scored, accuracy_input
    quarantine: DataFrame
    folder: str


def digit_job(spark: SparkSession, folder: str, name: str) -> JobReport:
    """Clean, quarantine, fit, score and report one digit workflow; reports are written."""
    run = run_workflow(spark, folder, name, check_all=True)
    out = run.folder
    counts = run.train.select(F.lit("train").alias("split")).unionByName(
        run.test.select(F.lit("test").alias("split"))
    ).groupBy("split").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    counts.write.mode("overwrite").parquet(f"{out}/counts")
    # every current test scan that could be scored is offered; those without a usable label
    # are skipped and count as wrong in the second accuracy
    offered = img.scorable(spark.read.parquet(f"{out}/current").where(F.col("split") == "test"))
    if WORKFLOWS[name][1]:
        offered = sample_split(offered, SAMPLE_FRACTION)
    ev.evaluation_totals(offered, run.scored).write.mode("overwrite").parquet(f"{out}/accuracy")
    ev.confusion_matrix(run.scored, ev.DIGITS, with_totals=True).write.mode("overwrite").parquet(
        f"{out}/confusion"
    )
    return JobReport(
        spark.read.parquet(f"{out}/confusion").orderBy("label"),
        spark.read.parquet(f"{out}/counts"),
        spark.read.parquet(f"{out}/accuracy"),
        spark.read.parquet(f"{out}/quarantine"),
        out,
    )


def digit_tree_job(spark: SparkSession, folder: str) -> DataFrame:
    return digit_job(spark, folder, "tree").confusion


def digit_forest_job(spark: SparkSession, folder: str) -> DataFrame:
    return digit_job(spark, folder, "forest").confusion


def digit_mlp_job(spark: SparkSession, folder: str) -> DataFrame:
    return digit_job(spark, folder, "mlp").confusion


def digit_mlp_binarized_job(spark: SparkSession, folder: str) -> DataFrame:
    return digit_job(spark, folder, "mlp_binarized").confusion


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy of the four workflows on the same cleaned data.

    The deliveries are cleaned once; every workflow trains on that written clean table.
    """
    out = run_folder(spark, "model_comparison")
    prepared = prepare_images(spark, folder, out)
    frames = []
    for name, (spec, sampled) in WORKFLOWS.items():
        train, test = train_test(prepared, sampled)
        model = clf.fit_workflow(train, spec)
        clf.score(model, test).write.mode("overwrite").parquet(f"{out}/scored_{name}")
        scored = spark.read.parquet(f"{out}/scored_{name}")
        n_train = train.count()
        totals = ev.evaluation_totals(test, scored)
        frames.append(
            totals.select(
                F.lit(name).alias("model"), F.lit(n_train).cast("bigint").alias("train_rows"),
                F.col("evaluated").alias("test_rows"), "correct",
                F.col("accuracy_input").alias("accuracy"),
            )
        )
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


MODEL_NAME = "digit_tree_workflow"


def folder_key(folder: str) -> str:
    """A short name for a data folder, to keep what is learned from each apart."""
    return hashlib.md5(folder.rstrip("/").encode()).hexdigest()[:12]


def saved_model_folder(spark: SparkSession, folder: str) -> str:
    return fixed_folder(spark, f"models/{MODEL_NAME}/{folder_key(folder)}")


def digit_model_save_load(spark: SparkSession, folder: str, verify: bool = True) -> DataFrame:
    """Fit the tree workflow, save it (overwriting), reload it in a new session and score.

    With ``verify`` the reloaded model's predictions are compared with the in-memory model's
    on every evaluated row, and a mismatch fails the job.
    """
    run = run_workflow(spark, folder, "tree")
    path = saved_model_folder(spark, folder)
    run.model.write().overwrite().save(path)
    other = spark.newSession()
    reloaded = PipelineModel.read().session(other).load(path)
    test = other.read.parquet(f"{run.folder}/current").where(
        (F.col("verdict") == "valid") & (F.col("split") == "test")
    )
    test = sample_split(test, SAMPLE_FRACTION)
    out = f"{run.folder}/reloaded"
    clf.score(reloaded, test).select("image_id", "label", "predicted_label").write.mode(
        "overwrite"
    ).parquet(out)
    result = spark.read.parquet(out)
    if verify:
        mismatches = (
            result.join(run.scored.select("image_id", F.col("predicted_label").alias("_mem")),
                        on="image_id", how="full_outer")
            .where(~F.col("predicted_label").eqNullSafe(F.col("_mem")))
            .count()
        )
        if mismatches:
            raise AssertionError(f"reloaded model disagrees on {mismatches} rows")
    return result


def load_saved_model(spark: SparkSession, folder: str) -> PipelineModel:
    """The saved tree workflow; fitted and saved first when no saved model exists."""
    path = saved_model_folder(spark, folder)
    saved = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/metadata/_SUCCESS")
    if not saved.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(saved):
        digit_model_save_load(spark, folder, verify=False)
    return PipelineModel.load(path)


def digit_batch_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score every current test scan with usable pixels using the saved model.

    Predictions are written (overwriting) to a table keyed by image_id, so a rerun after a
    stop replaces any partial output.
    """
    model = load_saved_model(spark, folder)
    test = img.scorable(img.current_images(read_images(spark, table_path(folder, "digit_test"))))
    out = fixed_folder(spark, f"predictions/digit_test/{folder_key(folder)}")
    clf.score_unlabeled(model, test).select("image_id", "predicted_label", "probability").write.mode(
        "overwrite"
    ).parquet(out)
    return spark.read.parquet(out)


SQL_STAGE_STATEMENT = (
    "SELECT label, count(*) AS scored, "
    "sum(CASE WHEN predicted_label = label THEN 1 ELSE 0 END) AS correct "
    "FROM __THIS__ GROUP BY label"
)


def sql_stage(spark: SparkSession, folder: str, statement: str = SQL_STAGE_STATEMENT) -> DataFrame:
    """Run ``statement`` over the stand-in-scored clean test scans bound as ``__THIS__``."""
    test = clean_status(spark, folder, "test")
    scored = test.select(
        "image_id", "label", stand_in_prediction(F.col("label"), F.col("image_id")).alias(
            "predicted_label"
        )
    )
    return run_sql_stage(scored, statement)
