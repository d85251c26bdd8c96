"""Jobs over a folder of tables: each reads its table and returns one row per document, page or match."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolift.llm.bpe import decode_ids, encode_texts
from promolift.llm.chat import format_conversations, read_conversations
from promolift.llm.decontaminate import find_benchmark_items
from promolift.llm.language import detect_languages, train_languages
from promolift.llm.near_copies import near_copy_classes
from promolift.llm.repetition import repetition_features
from promolift.llm.source_divergence import source_divergence
from promolift.llm.substring_copies import remove_repeated_passages
from promolift.llm.token_files import read_token_files, write_token_files
from promolift.llm.toxicity import fit_chain, score_chain
from promolift.llm.web_archive import read_archive, write_archive
from promolift.session import run_dir

#: White space between words.
SPACE = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def repetition_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol, line and repetition counts of every document, and whether it is kept."""
    return repetition_features(table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages that an earlier document holds."""
    cut = remove_repeated_passages(table(spark, root, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), SPACE, " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def tokenizer(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of every document to binary files, and return what the files hold."""
    folder = run_dir(spark, "token-files")
    directory = write_token_files(table(spark, root, "documents"), tokenizer("word_bpe_49k.json"), folder)
    return read_token_files(directory).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document and decode it again; digests of the ids and of the decoded text."""
    vocabulary = tokenizer("byte_bpe_50k.json")
    ids = encode_texts(table(spark, root, "documents").select("doc_id", "text"), vocabulary, keep_text=False)
    return decode_ids(ids, vocabulary).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The class of exact and near copies that each document belongs to."""
    return near_copy_classes(table(spark, root, "documents"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, from a model that a quarter of the documents did not teach."""
    documents = table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_languages(documents.where(~held_out))
    return detect_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


#: Junk text is predicted first, as insults are rare in it.
CATEGORIES = ["low_quality", "toxic"]


def toxic_documents(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """The documents with their category probabilities and ``is_toxic``; labels teach the chain."""
    labels = table(spark, root, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    chain = fit_chain(documents, labels, CATEGORIES)
    return score_chain(documents, chain, CATEGORIES).withColumn("is_toxic", F.col("p_toxic") >= 0.5)


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity probabilities and the verdict for every document."""
    found = toxic_documents(spark, table(spark, root, "documents").select("doc_id", "text"), root)
    return found.select("doc_id", "p_low_quality", "p_toxic", "is_toxic")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items that each document contains, with their edits."""
    return find_benchmark_items(table(spark, root, "documents"), table(spark, root, "benchmark"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and digest their turns and the text under the loss mask."""
    back = read_conversations(format_conversations(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid",
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to WARC archives, look up the URL of each in their index, and return what is read back."""
    pages = table(spark, root, "pages")
    directory = write_archive(pages, run_dir(spark, "archive"))
    return read_archive(directory, pages.select("url")).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def divergent_sources(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language lie apart in their words, and what each source overuses."""
    return source_divergence(table(spark, root, "documents"))
