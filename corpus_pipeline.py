"""Prepare a corpus for training: drop toxic documents and copies, cut repeated passages, drop benchmark leaks, encode.

Every stage takes the documents that the one before kept and returns them as a
DataFrame; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolift.llm.bpe import encode_texts
from promolift.llm.decontaminate import find_benchmark_items
from promolift.llm.jobs import table, tokenizer, toxic_documents
from promolift.llm.near_copies import near_copy_classes
from promolift.llm.substring_copies import remove_repeated_passages
from promolift.session import run_dir


OWN = ("doc_id", "text", "n_chars")


def apart(docs: DataFrame) -> DataFrame:
    """The documents with numbers for the names of all further columns, so that none clashes with what an operator adds."""
    return docs.toDF(*(c if c in OWN else f"further_{i}" for i, c in enumerate(docs.columns)))


def together(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of the documents under their own names again."""
    return found.select(*(F.col(c if c in OWN else f"further_{i}").alias(c) for i, c in enumerate(docs.columns)))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that the toxicity chain does not reject.

    Null and empty texts and repeated rows are judged like all others. Without
    labelled texts, every document stays.
    """
    return together(toxic_documents(spark, apart(docs), root).where("NOT is_toxic"), docs)


def with_row_key(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a stored ``row_key`` that is never null and never repeated, as ids may be."""
    folder = run_dir(spark, "keyed-documents")
    apart(docs).withColumn("row_key", F.monotonically_increasing_id()).write.parquet(folder)
    return spark.read.parquet(folder)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each class of exact and near copies: that with the smallest id, null ids last.

    Repeated rows are copies. Texts that are null or hold no word are copies of nothing, and all stay.
    """
    rows = with_row_key(spark, docs)
    classes = near_copy_classes(rows, doc_id="row_key").join(rows.select("row_key", "doc_id"), "row_key")
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_key")
    kept = classes.groupBy("class_id").agg(F.min(order).getField("row_key").alias("row_key"))
    return together(rows.join(kept, "row_key", "left_semi"), docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document holds, and drop documents of which nothing is left.

    Null and empty texts stay as they are. Rows that share an id keep each other's passages.
    """
    cut = remove_repeated_passages(apart(docs))
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    cut = cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, length).otherwise(F.col("n_chars")))
    return together(cut.where("n_removed = 0 OR n_removed < n_words"), docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that contain no benchmark item of five words or more; shorter ones occur in any text.

    Null and empty texts contain none. Repeated rows are judged one by one.
    """
    rows = with_row_key(spark, docs)
    items = table(spark, root, "benchmark").where(F.size(F.split(F.trim("text"), r"\s+")) >= 5)
    leaks = find_benchmark_items(rows, items, doc_id="row_key").select("row_key").distinct()
    return together(rows.join(leaks, "row_key", "left_anti"), docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each document that is left; none for a null or empty text."""
    ids = encode_texts(docs.select("doc_id", "text"), tokenizer("byte_bpe_50k.json"), keep_text=False)
    return ids.select("doc_id", "n_tokens", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored in the shared folder and read again."""
    folder = run_dir(spark, "corpus")
    docs = table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
