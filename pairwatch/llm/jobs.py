"""Jobs over the text tables of a data folder, each taking (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairwatch.llm import (decontamination, importance, language_model, packing, quality_model, rule_ledger, secret_scan,
                           simhash, slot_sharding, vector_links)
from pairwatch.llm.stored import stored
from pairwatch.llm.texts import by_document
from pairwatch.llm.tokens import token_pieces
from pairwatch.plans.io import table_location
from pairwatch.sources.topic import table_path

SHARDS = 24
SEQUENCE_TOKENS = 2048
TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _id_remainder(parts: int) -> Column:
    """The part of the documents that a document belongs to, for holding some out."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where credentials stand in each document, how many of each kind, and a digest to compare runs by."""
    docs = _table(spark, data_dir, "documents")
    found = by_document(docs, secret_scan.secret_spans(F.col("text")))
    base = ("assign", "access", "hex")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, base),
                        F.sha2(_joined(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
                        _joined(F.col("spans")).alias("spans"))


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard of nearly equal bytes for each document, through a map of virtual slots that is kept for the next run."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    records = slot_sharding.with_slots(_table(spark, data_dir, "documents").select(
        "doc_id", (F.length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")))
    sizes = stored(slot_sharding.slot_sizes(records), "slot-sizes")
    slot_map = slot_sharding.kept_map(spark, sizes, SHARDS, table_location(spark, "slot_map", data_dir))
    placed = slot_sharding.assign(records, slot_map, sizes)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("position").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for each document; a fifth of the documents is never learned from."""
    docs = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").where(_id_remainder(5) != 0)
    weights = quality_model.learn_from(docs, labels)
    scored = docs.select("doc_id", (_id_remainder(5) == 0).alias("held_out"),
                         quality_model.quality_score(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality_model.THRESHOLD).cast("int"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies in benchmark passages, and of which items."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.mark_passages(docs, _table(spark, data_dir, "benchmark"), "found")
    item = F.col("found.items")
    return found.select("doc_id", "found.n_words", "found.n_hit", F.size(item).cast("long").alias("n_items"),
                        F.sha2(F.array_join(item, ","), 256).alias("items_sha256"),
                        decontamination.contaminated(F.col("found")).alias("contaminated"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of each piece of each document in training sequences."""
    return pack_documents(_table(spark, data_dir, "documents"))


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """As ``packed_sequences``, for any documents; the tokenizer defaults to one in TOKENIZER_DIR."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    pieces = token_pieces(docs, path, SEQUENCE_TOKENS)
    pieces = stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces")
    return packing.pack(pieces, SEQUENCE_TOKENS).withColumn("length", F.col("length").cast("long"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule ledger of all documents, with the verdicts of the base and the default policy."""
    ledger = rule_ledger.ledger(_table(spark, data_dir, "documents"))
    base = rule_ledger.passes(F.col("failed"), rule_ledger.BASE_POLICY)
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~base).alias("base_failed"),
                         (base & rule_ledger.passes(F.col("failed"), rule_ledger.DEFAULT_POLICY)).alias("kept"),
                         F.col("failed").alias("failed_rules"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document; a quarter of the documents is never learned from."""
    docs = _table(spark, data_dir, "documents")
    model = language_model.learn_from(docs.where(_id_remainder(4) != 2))
    return by_document(docs, language_model.identify(F.col("text"), model)).select(
        "doc_id", (_id_remainder(4) == 2).alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of each document and the smallest doc_id of its group of near copies."""
    groups = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def target_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each document looks like the benchmark texts, and the rank of those drawn for that."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return importance.resample(docs, _table(spark, data_dir, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many near copies each vector has under its label, and the smallest vec_id of their group."""
    return vector_links.link_vectors(_table(spark, data_dir, "embeddings"))
