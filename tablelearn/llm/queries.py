"""The text operators applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tablelearn.llm import language, lines, packing, pages, phrases, quality, simhash, templates, token_files, urls
from tablelearn.session import run_folder
from tablelearn.sources.folder import table_path

#: Hosts and path starts whose pages are known to be wanted or not.
URL_RULES = [
    urls.Rule("allow", "com", "/"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _fold(folds: int):
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned on two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held = F.coalesce(_fold(3) == 1, F.lit(False))
    model = language.learn_languages(docs.where(~held))
    found = language.identify_languages(docs.select("doc_id", "text", held.alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned on four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held = F.coalesce(_fold(5) == 0, F.lit(False))
    labels = _table(spark, folder, "labels").where(~held).select("doc_id", "quality")
    model = quality.learn_quality(docs, labels=labels)
    scored = quality.score_quality(docs.withColumn("held_out", held), model)
    return scored.select("doc_id", "held_out", "score", "predicted")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint and group of every document."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = pages.main_text(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    found = urls.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return found.select("page_id", "host", "path", "rule", "verdict", "difference")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document goes in sequences of 2048 tokens."""
    found = pack_with_vocabulary(_table(spark, folder, "documents"))
    return found.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")


def pack_with_vocabulary(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Pack ``docs`` with the 50k byte-level BPE of the folder ``tokenizers``.

    The folder defaults to the environment variable TOKENIZER_DIR.
    """
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_documents(docs, ranks, special_tokens={"<|endoftext|>": 50256})


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that many pages of their source repeat."""
    docs = lines.drop_boilerplate(_table(spark, folder, "documents"))
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items, also with other numbers or names."""
    return templates.leaked_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def stored_token_ids(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's place and a checksum of its ids, read back from token files."""
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    out = run_folder(spark, "token_files")
    token_files.write_token_files(_table(spark, folder, "documents"), vocabulary, out)
    return token_files.read_token_files(spark, out).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def top_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best phrases of two or three words of each language."""
    return phrases.mine_phrases(_table(spark, folder, "documents"))
