"""Small table operators: SQL steps inside workflows, previews and row counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sql_stage(df: DataFrame, statement: str) -> DataFrame:
    """Run ``statement`` over ``df`` bound as ``__THIS__`` (an MLlib ``SQLTransformer``).

    Bind values as columns or literals inside the statement; never splice data into SQL text.
    """
    return SQLTransformer(statement=statement).transform(df)


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` the preview is repeatable (a top-n sort)."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
