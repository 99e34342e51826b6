"""Corpus jobs over the tables ``documents``, ``labels``, ``benchmark`` and ``embeddings``.

Every job is a function of ``(spark, tables_folder)``, reads its whole tables and
returns one row per document, piece or neighbour.  Digest columns make results easy to
compare; the operators themselves return texts, spans and token ids.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm import (
    bpe,
    decontamination,
    edit_counts,
    exact_dedup,
    infilling,
    near_dedup,
    neighbours,
    ngram_model,
    packing,
    secrets,
    sharding,
    toxicity,
    vector_codes,
)
from lakeworks.llm.storage import keep
from lakeworks.sources.tables import read_table

TOXIC = 0.7
SHARDS = 8


def near_duplicate_classes(spark: SparkSession, tables: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_dedup.near_duplicates(read_table(spark, tables, "documents"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in each document: counts by pattern, a digest of the spans found by patterns, and all spans."""
    found = secrets.find_secrets(read_table(spark, tables, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    by_pattern = F.filter("secrets", lambda x: x["kind"] != "random")
    return found.select("doc_id", *map(count, secrets.KINDS[:3]), F.sha2(_listed(by_pattern), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"), count("random"))


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Number of tokens of each document and digests of its token ids and of the text decoded from them."""
    return bpe.encoding_digests(read_table(spark, tables, "documents"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return neighbours.nearest(read_table(spark, tables, "embeddings"), F.col("vec_id") % 50 == 0)


def duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and the document that stays."""
    return exact_dedup.duplicate_groups(read_table(spark, tables, "documents"))


def tokens_after_masking(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of each document before and after its secrets are masked, by token trees that are stored with the texts."""
    counted = keep(edit_counts.token_trees(read_table(spark, tables, "documents").select("doc_id", "text")), "token-trees")
    edits = F.transform("secrets", lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), F.lit("<secret>").alias("by")))
    edited = edit_counts.apply_edits(secrets.find_secrets(counted).withColumn("secrets", edits), "secrets")
    return edited.select("doc_id", F.size("secrets").alias("n_edits"), "tokens_before", "tokens_after", "encoded_chars")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.pack_documents(read_table(spark, tables, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log10 probability of each document by a trigram model of six sevenths of the documents."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    held_out = ngram_model.held_out(F.col("doc_id"))
    model = ngram_model.train(docs.where(~held_out))
    scored = ngram_model.score_texts(docs, model, kept_columns=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of each document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    held_out = ngram_model.held_out(F.col("doc_id"), 3, 1)
    model = toxicity.train(docs.where(~held_out), read_table(spark, tables, "labels"))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"))


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The shard and slot of each document, and its shard if there were one more."""
    placed = sharding.assign_shards(read_table(spark, tables, "documents"), sharding.even_tree(SHARDS), sharding.even_tree(SHARDS + 1))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Words of each document that lie in passages of benchmark items, and those items."""
    found = decontamination.find_passages(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
    n_hit = F.aggregate("passages", F.lit(0).cast("long"), lambda total, x: total + x["end_word"] - x["first_word"])
    named = F.array_join(F.sort_array(F.transform("item_ids", lambda x: x.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"), F.sha2(named, 256).alias("items_sha256"), (n_hit > 0).alias("contaminated")
    )


def infilling_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How each document is cut and rearranged for infilling, with digests of the result and of the text restored from it."""
    moved = infilling.fill_in_middle(read_table(spark, tables, "documents"))
    restored = infilling.restore(F.col("output"), F.col("form"))
    return moved.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256")
    )


def compressed_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """A 16-byte code for each vector, with its error and the error of all vectors with its label."""
    coded, codebooks = vector_codes.compress_vectors(read_table(spark, tables, "embeddings"), kept_columns=("label",))
    coded = keep(coded, "codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
