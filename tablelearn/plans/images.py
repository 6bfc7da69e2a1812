"""Data-quality jobs over the digit-scan deliveries (``digit_train``, ``digit_test``).

Every function takes the Spark session and the folder that holds the delivery tables and
returns a DataFrame.  Functions that must leave durable tables behind (the clean table and its
quarantine, the upsert target) write them under the session's checkpoint folder and return
the table read back, so downstream work never depends on the lineage that produced it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.validation import VALID
from tablelearn.operators import images as img
from tablelearn.operators.features import binarized, as_doubles, feature_columns
from tablelearn.operators.labels import decode_labels, index_labels, label_vocabulary
from tablelearn.operators.sampling import balanced_sample
from tablelearn.operators.sampling import bernoulli_sample as seeded_sample
from tablelearn.operators.sampling import key_sample_predicate, sample_split
from tablelearn.operators.tables import preview
from tablelearn.operators.versions import current_versions, version_report
from tablelearn.plans.sql_common import CLEAN_BOTH, CURRENT_BOTH, PIXEL_LIST, PIXELS_USABLE, VERDICT, current, unit_hash
from tablelearn.session import run_folder, stored
from tablelearn.sources.folder import table_path
from tablelearn.streaming.store import read_store, upsert_latest
from tablelearn.sources.images import read_deliveries, read_images

SAMPLE_FRACTION = 0.2


def deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return read_deliveries(
        spark, table_path(folder, "digit_train"), table_path(folder, "digit_test")
    )


@dataclass
class PreparedImages:
    """Durable outputs of one cleaning run."""

    current: DataFrame  # every current version, with its verdict
    clean: DataFrame  # valid current versions
    quarantine: DataFrame  # invalid current versions with a reason
    folder: str


def prepare_images(
    spark: SparkSession, folder: str, out: str, key_fraction: float | None = None,
    check_all: bool = False,
) -> PreparedImages:
    """Deduplicate, keep current versions, validate, and write clean and quarantine tables.

    One shuffle reduces the deliveries to current versions; the result is written once,
    partitioned by verdict, so the clean table is a partition-pruned read and the quarantine
    table is written from the small invalid partitions without touching the pixels.

    ``key_fraction`` keeps only images in the repeatable key sample of that fraction.  The
    sample depends on (split, image_id) alone, so every version of an image is kept or
    dropped together and filtering the raw rows first gives exactly the sampled subset of
    the full result, with a proportionally smaller shuffle.  With ``check_all`` the other
    images get their verdict and quarantine row too, and only lose their pixels.
    """
    raw = deliveries(spark, folder)
    if key_fraction is not None and not check_all:
        raw = sample_split(raw, key_fraction)
    # verdicts depend on the row alone: given before the shuffle, they need no pixels after it
    checked = img.with_verdict(raw)
    if key_fraction is not None and check_all:
        sampled = key_sample_predicate(F.col("split"), "image_id", key_fraction)
        checked = checked.withColumn("pixels", F.when(sampled, F.col("pixels")))
    current = img.current_images(checked)
    current.write.mode("overwrite").partitionBy("verdict").parquet(f"{out}/current")
    stored = spark.read.parquet(f"{out}/current")
    stored.where(F.col("verdict") != VALID).select(
        "split", "image_id", "ingested_at", F.col("verdict").alias("reason"), "source_uri"
    ).write.mode("overwrite").parquet(f"{out}/quarantine")
    clean = stored.where(F.col("verdict") == VALID).select(
        "split", "image_id", "writer_id", "captured_at", "ingested_at", "source_uri", "label",
        "pixels",
    )
    return PreparedImages(stored, clean, spark.read.parquet(f"{out}/quarantine"), out)


def clean_images(spark: SparkSession, folder: str) -> DataFrame:
    """The deduplicated, validated table of current scans from both deliveries."""
    return prepare_images(spark, folder, run_folder(spark, "clean_images")).clean


def current_status(spark: SparkSession, folder: str) -> DataFrame:
    """Current version of every image of both deliveries: metadata, verdict, usable."""
    return img.current_status(deliveries(spark, folder))


def image_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every current scan that fails validation, with the first reason (written table).

    Verdicts are computed before the version shuffle, so no pixels cross the network.
    """
    out = run_folder(spark, "image_quarantine")
    current_status(spark, folder).where(F.col("verdict") != VALID).select(
        "split", "image_id", "ingested_at", F.col("verdict").alias("reason"), "source_uri"
    ).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def image_validation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Current images per split and verdict."""
    return img.validation_counts(current_status(spark, folder)).select(
        "split", "verdict", F.col("images").cast("bigint")
    )


def image_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Training images delivered more than once: versions, copies and relabelling."""
    train = read_images(spark, table_path(folder, "digit_train"))
    return version_report(train.select("image_id", "ingested_at", "label"))


def relabel_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Label corrections among re-delivered training images.

    One row per (first_label, current_label) pair of images whose label changed between the
    earliest and the latest version, with the number of such images.  Shows which digits
    operators confuse when typing labels.
    """
    report = image_versions(spark, folder).where(F.col("relabelled"))
    return report.groupBy("first_label", "current_label").agg(
        F.count(F.lit(1)).cast("bigint").alias("images")
    )


def image_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, versions, images, clean and sampled images per delivery."""
    return img.row_counts(deliveries(spark, folder), SAMPLE_FRACTION)


def image_upsert(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merge training deliveries into a table keyed by image_id (latest delivery wins).

    ``table`` is the folder of the target, a new one by default.  A delivery is known by the
    versions in it, so merging it again changes nothing, and another one adds to the table also
    when it comes through the same folder.
    """
    train = read_images(spark, table_path(folder, "digit_train"))
    table = table or run_folder(spark, "image_upsert")
    upsert_latest(train, delivery_id(train), table)
    return read_store(spark, table)


def delivery_id(df: DataFrame) -> int:
    """A number for the versions in ``df``, the same in any order and however often they repeat."""
    versions = df.select(F.xxhash64("image_id", "ingested_at").alias("version")).distinct()
    total = versions.agg(F.sum(F.col("version").cast("decimal(38,0)"))).first()[0]
    return int(total or 0) % 2**62


def current_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean current images of both deliveries, computed lazily (no written tables)."""
    return img.clean(img.current_images(deliveries(spark, folder)))


STATUS_COLUMNS = ("split", "image_id", "ingested_at", "label", "pixels")


def clean_status(
    spark: SparkSession, folder: str, split: str | None = None,
    columns: tuple[str, ...] = STATUS_COLUMNS,
) -> DataFrame:
    """Clean current images without their pixels, optionally one split.

    Only ``columns`` enter the version shuffle (the pixels are reduced to the verdict before
    it), so long metadata such as ``source_uri`` travels only when a caller asks for it.
    """
    if split is None:
        source = deliveries(spark, folder)
    else:
        source = read_images(spark, table_path(folder, f"digit_{split}"), split)
    keep = [c for c in source.columns if c in set(columns) | {"pixels", "label", "split"}]
    return img.current_status(source.select(*keep)).where(F.col("verdict") == VALID)


def sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The repeatable 20% key samples of clean training and test images: (split, image_id)."""
    return sample_split(clean_status(spark, folder), SAMPLE_FRACTION).select("split", "image_id")


def bernoulli_sample(spark: SparkSession, folder: str, fraction: float = 0.2, seed: int = 7) -> DataFrame:
    """Seeded Bernoulli sample of clean training images, persisted for later actions."""
    clean = clean_status(spark, folder, "train").select("image_id", "label")
    return seeded_sample(
        spark, clean, fraction, seed, run_folder(spark, "bernoulli_sample")
    )


def writer_balanced_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly a fifth of the clean training images, each writer as likely as any other."""
    clean = stored(clean_status(spark, folder, "train", STATUS_COLUMNS + ("writer_id",)).select("image_id", "writer_id", "label"))
    return balanced_sample(clean, clean.count() // 5, "writer_id", "image_id")


def feature_columns_table(spark: SparkSession, folder: str) -> DataFrame:
    """(position, column) of the pixel features of the training schema."""
    schema = spark.read.parquet(table_path(folder, "digit_train")).schema
    return feature_columns(spark, schema)


def image_preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The ``n`` clean training images with the smallest image_id, ordered by image_id."""
    clean = clean_status(
        spark, folder, "train", STATUS_COLUMNS + ("writer_id", "captured_at", "source_uri")
    )
    return preview(
        clean.select("image_id", "label", "writer_id", "captured_at", "source_uri"), n,
        ["image_id"],
    )


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """(split, image_id, features) with the pixels of each clean image as doubles."""
    return current_clean(spark, folder).select(
        "split", "image_id", as_doubles(F.col("pixels")).alias("features")
    )


def binarize_features(spark: SparkSession, folder: str, threshold: float = 127.5) -> DataFrame:
    """(split, image_id, bin_features, lit) of each clean image at ``threshold``."""
    bins = binarized(F.col("pixels"), threshold)
    return current_clean(spark, folder).select("split", "image_id", bins.alias("bin_features")).select(
        "split", "image_id", "bin_features",
        F.aggregate("bin_features", F.lit(0), lambda acc, v: acc + v.cast("int")).alias("lit"),
    )


def training_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary of clean training labels: (label_index, label, n)."""
    return label_vocabulary(clean_status(spark, folder, "train"))


def scorable_test(spark: SparkSession, folder: str) -> DataFrame:
    """Current test versions whose pixels are all usable, any label (metadata only)."""
    test = read_images(spark, table_path(folder, "digit_test"), "test").drop("source_uri")
    return img.current_status(test).where(F.col("usable"))


def index_test_labels(spark: SparkSession, folder: str) -> DataFrame:
    """(image_id, label, label_index) for test rows whose label is in the vocabulary."""
    vocab = F.broadcast(training_vocabulary(spark, folder))  # clean labels are digits: ten rows
    return index_labels(scorable_test(spark, folder).select("image_id", "label"), vocab).select(
        "image_id", "label", "label_index"
    )


def decode_test_labels(spark: SparkSession, folder: str) -> DataFrame:
    """(image_id, label_index, decoded_label): index then decode each clean test label."""
    vocab = F.broadcast(training_vocabulary(spark, folder))  # ten rows at most
    clean = clean_status(spark, folder, "test").select("image_id", "label")
    indexed = index_labels(clean, vocab)
    return decode_labels(indexed, vocab).select("image_id", "label_index", "decoded_label")


# -- reference SQL (DuckDB dialect), read by tests ---------------------------------------

IMAGE_VALIDATION_COUNTS_SQL = f"""
SELECT split, verdict, count(*)::BIGINT AS images
FROM (SELECT split, {VERDICT} AS verdict FROM ({CURRENT_BOTH}))
GROUP BY split, verdict"""

IMAGE_QUARANTINE_SQL = f"""
SELECT split, image_id, ingested_at, verdict AS reason, source_uri
FROM (SELECT *, {VERDICT} AS verdict FROM ({CURRENT_BOTH}))
WHERE verdict <> 'valid'"""

CLEAN_IMAGES_SQL = f"""
SELECT split, image_id, writer_id, captured_at, ingested_at, source_uri, label,
       list_value({PIXEL_LIST}) AS pixels
FROM ({CLEAN_BOTH})"""

IMAGE_UPSERT_SQL = f"""
SELECT image_id, writer_id, captured_at, ingested_at, source_uri, label,
       list_value({PIXEL_LIST}) AS pixels
FROM {current('digit_train')}"""

IMAGE_VERSIONS_SQL = """
WITH v AS (
  SELECT image_id, ingested_at, count(*) AS copies, any_value(label) AS label
  FROM digit_train GROUP BY image_id, ingested_at),
r AS (
  SELECT *, row_number() OVER (PARTITION BY image_id ORDER BY ingested_at) AS first_rank,
         row_number() OVER (PARTITION BY image_id ORDER BY ingested_at DESC) AS last_rank
  FROM v),
g AS (
  SELECT image_id, count(*)::BIGINT AS versions, sum(copies)::BIGINT AS copies,
         max(CASE WHEN first_rank = 1 THEN label END) AS first_label,
         max(CASE WHEN last_rank = 1 THEN label END) AS current_label
  FROM r GROUP BY image_id)
SELECT image_id, versions, copies, first_label, current_label,
       first_label IS DISTINCT FROM current_label AS relabelled
FROM g WHERE copies > 1"""

RELABEL_PAIRS_SQL = f"""
WITH report AS ({IMAGE_VERSIONS_SQL})
SELECT first_label, current_label, count(*)::BIGINT AS images
FROM report WHERE relabelled
GROUP BY first_label, current_label"""

IMAGE_ROW_COUNTS_SQL = f"""
WITH raw AS (
  SELECT 'train' AS split, image_id, ingested_at FROM digit_train
  UNION ALL SELECT 'test', image_id, ingested_at FROM digit_test),
base AS (
  SELECT split, count(*)::BIGINT AS rows,
         count(DISTINCT (image_id, ingested_at))::BIGINT AS versions,
         count(DISTINCT image_id)::BIGINT AS images
  FROM raw GROUP BY split),
cl AS (
  SELECT split, count(*)::BIGINT AS clean,
         count(*) FILTER (WHERE {unit_hash('split', 'image_id')} < 0.2)::BIGINT AS sampled
  FROM ({CLEAN_BOTH}) GROUP BY split)
SELECT b.split, b.rows, b.versions, b.images, coalesce(c.clean, 0)::BIGINT AS clean,
       coalesce(c.sampled, 0)::BIGINT AS sampled
FROM base b LEFT JOIN cl c USING (split)"""

SAMPLE_ROWS_SQL = f"""
SELECT split, image_id FROM ({CLEAN_BOTH})
WHERE {unit_hash('split', 'image_id')} < 0.2"""

IMAGE_PREVIEW_SQL = f"""
SELECT image_id, label, writer_id, captured_at, source_uri
FROM ({CLEAN_BOTH}) WHERE split = 'train'
ORDER BY image_id LIMIT 20"""

ASSEMBLE_FEATURES_SQL = f"""
SELECT split, image_id, list_transform(list_value({PIXEL_LIST}), lambda x: CAST(x AS DOUBLE)) AS features
FROM ({CLEAN_BOTH})"""

BINARIZE_FEATURES_SQL = f"""
WITH b AS (
  SELECT split, image_id,
         list_transform(list_value({PIXEL_LIST}), lambda x: CASE WHEN x > 127.5 THEN 1.0 ELSE 0.0 END::DOUBLE)
           AS bin_features
  FROM ({CLEAN_BOTH}))
SELECT split, image_id, bin_features,
       CAST(list_sum(bin_features) AS INTEGER) AS lit
FROM b"""

_VOCABULARY = f"""
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, CAST(label AS VARCHAR)) - 1 AS INTEGER)
           AS label_index,
         label, count(*)::BIGINT AS n
  FROM ({CLEAN_BOTH}) WHERE split = 'train' GROUP BY label"""

LABEL_VOCABULARY_SQL = _VOCABULARY

INDEX_LABELS_SQL = f"""
WITH vocab AS ({_VOCABULARY})
SELECT t.image_id, t.label, v.label_index
FROM {current('digit_test')} t JOIN vocab v ON t.label = v.label
WHERE {PIXELS_USABLE}"""

DECODE_LABELS_SQL = f"""
WITH vocab AS ({_VOCABULARY})
SELECT t.image_id, v.label_index, v.label AS decoded_label
FROM ({CLEAN_BOTH}) t JOIN vocab v ON t.label = v.label
WHERE t.split = 'test'"""

WRITER_BALANCED_SAMPLE_SQL = f"""
WITH clean AS (
  SELECT image_id, writer_id, label, 1 / count(*) OVER (PARTITION BY writer_id) AS weight
  FROM ({CLEAN_BOTH}) WHERE split = 'train')
SELECT * FROM clean
ORDER BY -ln(({unit_hash("'draw'", 'image_id')} * 4294967296 + 1) / 4294967296) / weight, image_id
LIMIT (SELECT count(*) // 5 FROM clean)"""
