"""The corpus operators applied to the stored tables, with production settings.

Each function takes (spark, data_dir) and covers its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.llm import (
    chat,
    decontaminate,
    jaccard_join,
    language_id,
    licences,
    mixing,
    quality,
    suffix_dedup,
    vantage_trees,
    warc,
)
from tickframe.llm import personal_data as personal_data_spans
from tickframe.session import work_dir
from tickframe.sources.tables import read_table


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3, repeating, takes of each document."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "source"])
    return mixing.mix(spark, docs, keep=["doc_id"])


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, histogram distances and the verdict of the quality rules for each document."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    return quality.judge(spark, docs, keep=["doc_id"])


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document states, with the paragraphs that state them."""
    return licences.scan(spark, read_table(spark, data_dir, "documents", ["doc_id", "text"]), keep=["doc_id"])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in passages of benchmark items, and the items."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    found = decontaminate.find_leaks(spark, docs, read_table(spark, data_dir, "benchmark"), keep=["doc_id"])
    n_hit = F.aggregate("leaks", F.lit(0).cast("bigint"), lambda n, leak: n + leak["end"] - leak["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def identify_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, by a model that never saw the held-out fifth."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    model = language_id.fit(docs.where(~held_out), os.environ["TOKENIZER_DIR"])
    return language_id.identify(spark, docs, model, keep=["doc_id"]) \
        .select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingles of each document, and the smallest document that near-duplicate links lead to."""
    return jaccard_join.near_duplicates(spark, read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 50-byte strings that earlier documents hold."""
    found = suffix_dedup.remove_repeats(spark, read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    n_removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, span: n + span["end"] - span["start"])
    return found.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to WARC archives, normalised, and read back through the offset index."""
    folder = work_dir(spark, "page-archives")
    warc.write_archives(spark, read_table(spark, data_dir, "pages"), f"{folder}/plain")
    records = warc.read_records(warc.normalise(spark, f"{folder}/plain", folder))

    def page(uri: str) -> Column:
        return F.try_to_number(F.regexp_extract(uri, r"<urn:page:(-?\d+)>", 1), F.lit("S9999999999999999999")).cast("bigint")

    return records.select(page("record_id").alias("page_id"), F.coalesce(F.octet_length("payload"), "payload_length").cast("bigint").alias("payload_bytes"),
                          F.coalesce(F.sha2("payload", 256), F.regexp_replace("payload_digest", "^sha256:", "")).alias("payload_digest"),
                          "record_type", page("refers_to").alias("refers_to"))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Conversations of (conv_id, turn, role, text) formatted as threads, with digests of what reads back.

    Turns follow their number, null last; equal numbers are ordered by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    messages = conversations.withColumn("node", F.row_number().over(order)) \
        .select(F.col("conv_id").alias("tree"), "node", (F.col("node") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score"))
    done = chat.format_branches(messages).select(F.col("tree").alias("conv_id"), chat.formatted().alias("formatted"), chat.learned().alias("learned"))
    turns = done.withColumn("turns", chat.read_turns("formatted"))
    written = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return turns.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(written, 256).alias("turns_sha256"),
                        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                        F.length("formatted").cast("bigint").alias("formatted_chars"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts of the base kinds, and all spans."""
    found = personal_data_spans.find(spark, read_table(spark, data_dir, "documents", ["doc_id", "text"]))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data_spans.KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors nearest to every twentieth one, among all others."""
    rows = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"])
    return vantage_trees.nearest(rows, rows.where(F.col("vec_id") % 20 == 0)).withColumnRenamed("id", "vec_id")
