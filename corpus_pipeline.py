"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns the documents that go on, with the columns of
``documents``; the last returns the places of their tokens in sequences. ``run`` stores every
stage's result in the shared folder before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenkeel.llm.language import UNKNOWN, identify_languages, train_network, training_texts
from evenkeel.llm.packing import packed_sequences
from evenkeel.llm.personal_data import redact_personal_data
from evenkeel.llm.simhash import similar_components
from evenkeel.llm.storage import stored
from evenkeel.llm.suffixes import remove_repeated_bytes
from evenkeel.llm.tokens import vocabulary_path


def language_id(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no language: null texts and those without a letter. Missing lang values are filled in."""
    texts, labels = training_texts(docs)
    found = identify_languages(docs, train_network(texts, labels) if texts else None)
    known = found.where((F.col("lang_pred") != UNKNOWN) | F.lit(not texts) & F.col("text").rlike(r"\p{L}"))
    guess = F.when(F.col("lang_pred") != UNKNOWN, F.col("lang_pred"))
    return known.withColumn("lang", F.coalesce("lang", guess)).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates.

    Rows with equal doc_id are one document and stay or go together.
    """
    groups = stored(similar_components(docs), "groups")
    return docs.join(groups.where("component_id < doc_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def without_cut_characters(text: Column) -> Column:
    """``text`` without bytes that form no character. Its own U+FFFD are escaped while that sign marks them."""
    for old, new in (("\x01", "\x01a"), ("\ufffd", "\x01b")):
        text = F.replace(text, F.lit(old), F.lit(new))
    text = F.make_valid_utf8(text)
    for old, new in (("\ufffd", ""), ("\x01b", "\ufffd"), ("\x01a", "\x01")):
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def repeated_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove long passages that occur more than once. Documents stay, if with an empty text.

    A character that a removed span cuts goes with it. Rows with equal doc_id get the columns of one of them.
    """
    kept = without_cut_characters(F.col("kept").cast("string"))
    left = remove_repeated_bytes(docs).select("doc_id", kept.alias("text"))
    rest = docs.drop("text", "n_chars").dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "own_id")
    return left.join(rest, F.col("doc_id").eqNullSafe(F.col("own_id"))).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return redact_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 4096 tokens."""
    return packed_sequences(docs, vocabulary_path("word_bpe_49k.json"))


STAGES = [
    ("language ID", language_id),
    ("SimHash near-dedup", near_duplicates),
    ("suffix-array dedup", repeated_text),
    ("PII", personal_data),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "stage")
    return docs
