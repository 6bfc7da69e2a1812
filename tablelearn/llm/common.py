"""Small helpers the text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from tablelearn.session import checkpoint_root


def settled(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and read it back.

    Later steps then survive lost executors and do not repeat the work above.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row.

    An expression that ``use`` puts inside a lambda would otherwise be computed again for every
    element of the array that the lambda runs over.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def free_names(df: DataFrame, *wanted: str) -> list[str]:
    """Working column names that no column of ``df`` has, whatever its case."""
    taken = {c.lower() for c in df.columns}
    names = []
    for name in wanted:
        while name.lower() in taken:
            name += "_"
        names.append(name)
    return names


def labelled_sample(
    df: DataFrame, text: str, label: str, per_label: int, labels: DataFrame | None = None, on: str = "doc_id"
) -> DataFrame:
    """At most ``per_label`` different texts of each label, as ``text``, ``label`` and ``key``.

    The label is a column of ``df``, or of ``labels``, which then joins by the column ``on``;
    only hashes of texts are shuffled for that.  The texts with the smallest hashes are taken,
    so reruns choose the same ones and a text with thousands of copies counts once.  Rows with
    a null text or label are left out.
    """
    df = df.where(F.col(text).isNotNull())
    key = F.xxhash64(text).alias("key")
    if labels is None:
        chosen = df.select(F.col(label).alias("label"), key)
    else:
        chosen = df.select(on, key).join(labels.select(on, F.col(label).alias("label")), on).select("label", "key")
    chosen = chosen.where("label is not null").distinct()
    # the smallest of each part first, so that a label with most of the rows is many tasks' work;
    # no task of the later steps gets more than 16 * per_label rows of a label
    for parts in (256, 16, 1):
        order = Window.partitionBy("label", F.pmod("key", F.lit(parts))).orderBy("key")
        chosen = chosen.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_label)
    # at most per_label rows for each label, so a copy on every executor is safe
    chosen = F.broadcast(chosen.select("label", "key"))
    return df.select(F.col(text).alias("text"), key).join(chosen, "key").dropDuplicates(["label", "key"])
