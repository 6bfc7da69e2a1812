"""Feature preparation: choosing, packing and thresholding pixel features.

Pixels travel as one ``array<int>`` column.  ``assemble_features`` turns it into the
``array<double>`` / ``vector`` that MLlib expects with one higher-order expression, which keeps
the plan narrow enough for whole-stage code generation (a 784-column row would exceed
``spark.sql.codegen.maxFields``).
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tablelearn.sources.images import IMAGE_META, pixel_columns

DEFAULT_THRESHOLD = 127.5


def feature_columns(
    spark: SparkSession, schema: StructType, exclude: tuple[str, ...] = IMAGE_META
) -> DataFrame:
    """(position, column) of every feature column, chosen by name, in schema order."""
    cols = pixel_columns(schema, exclude)
    out_schema = StructType(
        [StructField("position", IntegerType(), False), StructField("column", StringType(), False)]
    )
    return spark.createDataFrame(list(enumerate(cols)), out_schema)


def as_doubles(pixels: Column) -> Column:
    return F.transform(pixels, lambda p: p.cast("double"))


def binarized(pixels: Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """1.0 where a value is strictly above ``threshold``, else 0.0 (equal maps to 0.0)."""
    return F.transform(
        pixels, lambda p: F.when(p.cast("double") > F.lit(float(threshold)), 1.0).otherwise(0.0)
    )


def assemble_features(df: DataFrame, pixels: str = "pixels", out: str = "features") -> DataFrame:
    """Add ``out`` = the pixels as an ``array<double>`` in order."""
    return df.withColumn(out, as_doubles(F.col(pixels)))


def binarize_features(
    df: DataFrame, threshold: float = DEFAULT_THRESHOLD, pixels: str = "pixels",
    out: str = "bin_features",
) -> DataFrame:
    """Add ``out`` = thresholded pixels and ``lit`` = how many are 1.0."""
    bins = binarized(F.col(pixels), threshold)
    return df.withColumn(out, bins).withColumn(
        "lit", F.aggregate(F.col(out), F.lit(0), lambda acc, v: acc + v.cast("int"))
    )


def feature_vector(pixels: Column) -> Column:
    """Pixels as an MLlib dense vector."""
    return array_to_vector(as_doubles(pixels))
