"""Validation verdicts for digit scans, as column expressions.

A scan is usable for training when its label is a digit 0-9 and every pixel is present and
within 0-255.  The verdict names the first rule a row breaks, in this order:

* ``label_missing``      - the label is null
* ``label_unreadable``   - the operator marked the label -1
* ``label_out_of_range`` - any other label outside 0-9
* ``pixel_missing``      - a pixel is null
* ``pixel_out_of_range`` - a pixel lies outside 0-255
* ``valid``              - none of the above
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VALID = "valid"
VERDICTS = (
    "label_missing",
    "label_unreadable",
    "label_out_of_range",
    "pixel_missing",
    "pixel_out_of_range",
    VALID,
)
PIXEL_MIN = 0
PIXEL_MAX = 255


def pixels_missing(pixels: Column) -> Column:
    return F.exists(pixels, lambda p: p.isNull())


def pixels_out_of_range(pixels: Column) -> Column:
    """True when a non-null pixel lies outside 0-255 (array_min/array_max skip nulls)."""
    return (F.array_min(pixels) < PIXEL_MIN) | (F.array_max(pixels) > PIXEL_MAX)


def pixel_problem(pixels: Column) -> Column:
    """'pixel_missing', 'pixel_out_of_range' or null when every pixel is usable."""
    return F.when(pixels_missing(pixels), F.lit("pixel_missing")).when(
        pixels_out_of_range(pixels), F.lit("pixel_out_of_range")
    )


def pixels_usable(pixels: Column) -> Column:
    """True when every pixel is non-null and within 0-255 (whatever the label)."""
    return ~pixels_missing(pixels) & ~pixels_out_of_range(pixels)


def label_is_digit(label: Column) -> Column:
    return label.isNotNull() & label.between(0, 9)


def verdict_from(label: Column, problem: Column) -> Column:
    """The verdict given the label and a precomputed ``pixel_problem``."""
    return (
        F.when(label.isNull(), F.lit("label_missing"))
        .when(label == -1, F.lit("label_unreadable"))
        .when(~label.between(0, 9), F.lit("label_out_of_range"))
        .otherwise(F.coalesce(problem, F.lit(VALID)))
    )


def image_verdict(label: Column, pixels: Column) -> Column:
    """The first rule the scan breaks, or ``valid``."""
    return verdict_from(label, pixel_problem(pixels))
