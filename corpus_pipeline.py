"""Turn raw documents into packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and works on all documents that the stage before it
kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigsight.llm.line_quality import assess_quality, learn_line_model
from rigsight.llm.near_duplicates import near_duplicates
from rigsight.llm.packing import pack_documents
from rigsight.llm.repeated_passages import remove_repeated_passages
from rigsight.llm.surrogates import replace_personal_data
from rigsight.session import stored
from rigsight.sources.tables import read_table


def _whole_row(docs: DataFrame, *without: str) -> Column:
    """The columns of a document as one, so that an operator can hand them on."""
    return F.struct(*(F.col(f"`{name}`") for name in docs.columns if name not in without))


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or are mostly boilerplate."""
    model = learn_line_model(docs, read_table(spark, tables_dir, "labels"))
    judged = assess_quality(docs.select("doc_id", "text", _whole_row(docs).alias("row")), model, carried="row")
    return judged.where("kept").select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Verdicts go by doc_id and a digest of the text, since a doc_id may be null or repeated.
    """
    keyed = docs.withColumn("text_key", F.md5(F.col("text").cast("string")))
    kept = near_duplicates(keyed, carried="text_key").where("kept").select(
        F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key"))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & F.col("text_key").eqNullSafe(F.col("kept_key"))
    return keyed.join(kept, same, "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages that an earlier document holds; documents without any keep their layout."""
    left = remove_repeated_passages(
        docs.select("doc_id", "text", _whole_row(docs, "text").alias("row")), carried="row", keep_layout=True)
    n_chars = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("row.n_chars"))
    return left.select("row.*", "text", n_chars.alias("new_n_chars")).drop("n_chars").withColumnRenamed("new_n_chars", "n_chars").select(*docs.columns)


def replace_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put surrogates in place of personal data."""
    replaced = replace_personal_data(docs)
    return replaced.withColumn("n_chars", F.when(F.col("n_replaced") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))) \
        .select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the tokens of all documents left into training sequences."""
    return pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", replace_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read back."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
