"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame that is written as
Parquet and read again as the next stage's ``docs``.  All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.decontamination import contained_items
from tributary.llm.language_id import UNDETERMINED, identify_languages, learn_languages
from tributary.llm.near_duplicates import near_duplicates
from tributary.llm.packing import pack, read_tokenizer, token_pieces
from tributary.llm.personal_data import mask_personal_data
from tributary.llm.staging import stored
from tributary.sources.tables import scan_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with letters; those without, which are in no language, go.

    A text in a language that no labelled document teaches counts as the nearest learned one and stays.
    """
    found = identify_languages(docs, learn_languages(docs))
    return found.filter(F.col("lang_pred") != UNDETERMINED).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates; rows that repeat an id and its text count once.

    Rows without doc_id cannot be told apart: all different ones stay if any does.
    """
    ids = (near_duplicates(docs).groupBy(F.col("doc_id").alias("of"))
           .agg(F.bool_or("kept").alias("kept"), (F.count("*") > 1).alias("repeated")))
    ids = stored(ids.filter("repeated or not kept"), "duplicate_documents")
    same = F.col("doc_id").eqNullSafe(F.col("of"))
    single = docs.join(ids.select("of"), same, "left_anti")
    repeated = ids.filter("kept").select("of")
    if repeated.isEmpty():
        return single
    return single.unionAll(docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = contained_items(docs, scan_table(spark, data_dir, "benchmark"))
    leaks = stored(leaks.select(F.col("doc_id").alias("leak_id")).distinct(), "leaking_documents")
    return docs.join(leaks, F.col("doc_id").eqNullSafe(F.col("leak_id")), "left_anti")


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, repeated rows included, with personal data in their texts replaced by its kind.

    A null text stays null, and so does its number of characters.
    """
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, in pieces placed in sequences of at most 4096 tokens.

    A null or empty text is packed as an end mark alone, and repeated rows are packed each.
    """
    return pack(stored(token_pieces(docs, read_tokenizer()), "token_pieces"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed sequences."""
    docs = scan_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
