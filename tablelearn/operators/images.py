"""Cleaning digit-scan deliveries: current versions, validation, quarantine and counts.

Cleaning order matters: the current version of an image is chosen *first* and validated
*second*, so an image whose latest delivery is broken is dropped (and quarantined) rather than
silently replaced by an older, valid delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.hashing import unit_hash
from tablelearn.functions.validation import (
    VALID,
    image_verdict,
    pixel_problem,
    pixels_usable,
    verdict_from,
)
from tablelearn.operators.versions import current_versions

SPLIT_KEY = ["split", "image_id"]


def _keys(df: DataFrame) -> list[str]:
    return ["split", "image_id"] if "split" in df.columns else ["image_id"]


def current_images(df: DataFrame) -> DataFrame:
    """Current version of every image (per split when the input has a ``split`` column)."""
    return current_versions(df, _keys(df), "ingested_at")


def image_status(df: DataFrame) -> DataFrame:
    """Metadata of each row with its ``verdict`` and ``usable`` (pixels all valid), no pixels.

    Both flags depend on the row alone, so they are computed in the scan's own task and the
    later version shuffle moves a few metadata columns instead of the whole image.
    """
    meta = [c for c in df.columns if c != "pixels"]
    checked = df.select(*meta, pixel_problem(F.col("pixels")).alias("_problem"))
    return checked.select(
        *meta,
        verdict_from(F.col("label"), F.col("_problem")).alias("verdict"),
        F.col("_problem").isNull().alias("usable"),
    )


def current_status(df: DataFrame) -> DataFrame:
    """Current version of every image as metadata + verdict + usable (no pixels)."""
    return current_versions(image_status(df), _keys(df), "ingested_at")


def with_verdict(df: DataFrame) -> DataFrame:
    """Add ``verdict``: the first validation rule the row breaks, or 'valid'."""
    return df.withColumn("verdict", image_verdict(F.col("label"), F.col("pixels")))


def clean(current: DataFrame) -> DataFrame:
    """Valid current versions: label 0-9 and every pixel non-null within 0-255."""
    return with_verdict(current).where(F.col("verdict") == VALID).drop("verdict")


def scorable(current: DataFrame) -> DataFrame:
    """Current versions whose pixels are all usable, whatever their label (null, -1 ...)."""
    return current.where(pixels_usable(F.col("pixels")))


def quarantine(current: DataFrame) -> DataFrame:
    """Current versions that fail validation, with the first reason, metadata unchanged."""
    keys = _keys(current)
    return (
        with_verdict(current)
        .where(F.col("verdict") != VALID)
        .select(*keys, "ingested_at", F.col("verdict").alias("reason"), "source_uri")
    )


def validation_counts(current: DataFrame) -> DataFrame:
    """Number of current images per split and verdict (from ``current_status`` rows)."""
    return (
        current
        .groupBy("split", "verdict")
        .agg(F.count(F.lit(1)).alias("images"))
    )


def clean_images(deliveries: DataFrame) -> DataFrame:
    """The deduplicated, validated table of current scans (one row per split, image_id)."""
    return clean(current_images(deliveries)).select(
        "split", "image_id", "writer_id", "captured_at", "ingested_at", "source_uri", "label",
        "pixels",
    )


def row_counts(deliveries: DataFrame, fraction: float = 0.2) -> DataFrame:
    """Per split: rows, distinct versions, images, clean images and key-sampled clean images.

    Works on the metadata only; the pixels enter through one boolean computed before any
    shuffle, so the counting shuffles stay narrow.
    """
    slim = deliveries.select(
        "split", "image_id", "ingested_at",
        image_verdict(F.col("label"), F.col("pixels")).alias("verdict"),
    )
    per_version = slim.groupBy("split", "image_id", "ingested_at").agg(
        F.count(F.lit(1)).alias("_rows"), F.first("verdict").alias("verdict")
    )
    per_image = per_version.groupBy("split", "image_id").agg(
        F.sum("_rows").alias("_rows"),
        F.count(F.lit(1)).alias("_versions"),
        F.max(F.struct("ingested_at", "verdict")).alias("_cur"),
    )
    is_clean = F.col("_cur.verdict") == VALID
    sampled = is_clean & (unit_hash(F.col("split"), F.col("image_id")) < F.lit(fraction))
    return per_image.groupBy("split").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.sum("_versions").cast("bigint").alias("versions"),
        F.count(F.lit(1)).cast("bigint").alias("images"),
        F.count_if(is_clean).cast("bigint").alias("clean"),
        F.count_if(sampled).cast("bigint").alias("sampled"),
    )
