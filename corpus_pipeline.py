"""From raw documents to packed training sequences.

Each stage takes what the one before it kept: documents in no known language go, lines that a
source repeats on many pages are cut, one document of each group of near-duplicates stays,
documents that hold benchmark items go, and the rest is packed into token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablelearn.llm import language, lines, queries, simhash, templates
from tablelearn.session import run_folder
from tablelearn.sources.folder import table_path


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is close to a language that the labelled ones teach."""
    found = language.identify_languages(docs.withColumn("kept", F.struct(*docs.columns)), language.learn_languages(docs))
    return found.where(~F.col("rejected")).select("kept.*")


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that many pages of their source repeat."""
    cut = lines.drop_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long"))
    return cut.select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return templates.drop_leaks(docs, spark.read.parquet(table_path(folder, "benchmark")))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces with their places in sequences of 2048 tokens."""
    return queries.pack_with_vocabulary(docs)


STAGES = [
    ("known language", known_language),
    ("without boilerplate", without_boilerplate),
    ("without near duplicates", without_near_duplicates),
    ("without benchmark items", without_benchmark),
    ("packed", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each result stored before the next begins."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
