"""Cleaning a text corpus for training: five stages over a table of documents.

Each stage takes ``(spark, docs, tables_folder)`` and returns a table; ``run`` writes
every stage's result as Parquet and hands it to the next.  All stages but the last
return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm import exact_dedup, near_dedup, packing, secrets, toxicity
from lakeworks.llm.queries import TOXIC
from lakeworks.llm.storage import keep
from lakeworks.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents below the toxicity score at which one is rejected, by a model of all labelled documents."""
    model = toxicity.train(docs, read_table(spark, tables, "labels"))
    scored = toxicity.score_toxicity(docs, model, score_column="__toxicity")
    return scored.where(F.col("__toxicity") < TOXIC).select(docs.columns)


def _numbered(docs: DataFrame) -> DataFrame:
    return keep(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group whose texts differ in white space at most."""
    rows = _numbered(docs)
    groups = exact_dedup.duplicate_groups(rows, id_column="__row")
    return rows.join(groups.where(~F.col("kept")).select("__row"), "__row", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each class of near duplicates."""
    rows = _numbered(docs)
    classes = near_dedup.near_duplicates(rows, id_column="__row")
    return rows.join(classes.where("class_id != __row").select("__row"), "__row", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with secrets replaced and ``n_chars`` as the text now has."""
    masked = secrets.mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Training sequences: every token of every document in one piece of a sequence."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
