"""Label vocabulary, indexing and decoding.

The vocabulary is the distinct training labels ranked by frequency, most frequent first,
ties broken by the label's decimal text (so '10' precedes '2').  This is exactly the order of
MLlib's ``StringIndexer(stringOrderType='frequencyDesc')``, which the fitted workflows use; the
table operators here compute the same ranking with one aggregation and a window over the
(small) set of distinct labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def label_vocabulary(train: DataFrame, label: str = "label") -> DataFrame:
    """(label_index, label, n): one row per distinct non-null training label.

    The counting is a partial-then-final aggregation; only one row per distinct label reaches
    the ranking window.
    """
    counts = train.where(F.col(label).isNotNull()).groupBy(label).agg(
        F.count(F.lit(1)).alias("n")
    )
    rank = Window.orderBy(F.col("n").desc(), F.col(label).cast("string").asc())
    return counts.select(
        (F.row_number().over(rank) - 1).cast("int").alias("label_index"),
        F.col(label),
        F.col("n").cast("bigint"),
    )


def index_labels(df: DataFrame, vocabulary: DataFrame, label: str = "label") -> DataFrame:
    """Add ``label_index``; rows whose label is null or not in the vocabulary are dropped.

    The vocabulary has one row per class.  Spark broadcasts it when its measured size is under
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise, so a very large label set
    still joins safely.
    """
    vocab = vocabulary.select(F.col(label), F.col("label_index"))
    return df.join(vocab, on=label, how="inner")


def decode_labels(
    df: DataFrame, vocabulary: DataFrame, index: str = "label_index", out: str = "decoded_label",
    label: str = "label",
) -> DataFrame:
    """Add ``out`` = the vocabulary label at ``index``, in the label's own type."""
    vocab = vocabulary.select(F.col("label_index").alias(index), F.col(label).alias(out))
    return df.join(vocab, on=index, how="left")
