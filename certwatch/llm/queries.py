"""Jobs over the corpus tables; each takes a session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from certwatch.llm import archives, contamination, near_duplicates, personal_data, quality, repeats, set_join, sharding, subwords, token_files, url_rules
from certwatch.llm.staging import new_folder


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def pages(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/pages.parquet")


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    return quality.ledger(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality.passes(quality.BASE)).alias("base_failed"), quality.passes(quality.STANDARD).alias("kept"), "failures", "n_lines",
    )


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    found = personal_data.find_personal_data(documents(spark, folder))
    plain = F.filter("spans", lambda s: ~s["disguised"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, personal_data.KINDS), F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["disguised"])).cast("long").alias("n_disguised"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Forty shards of the documents whose row counts differ by at most one."""
    placed = sharding.assign_shards(documents(spark, folder), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


#: Host, path and verdict of the rules for crawled pages.
PAGE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page may be used, and the rule that says so."""
    rules = spark.range(1).select(F.inline(F.array(*(F.struct(*map(F.lit, rule)) for rule in PAGE_RULES)))).toDF("host", "path", "verdict")
    return url_rules.judge_urls(pages(spark, folder), rules).drop("url")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep."""
    groups = near_duplicates.near_duplicate_groups(documents(spark, folder))
    return groups.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def alike_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document under links between texts whose three-word shingles are at least 90 % alike."""
    return set_join.similarity_groups(documents(spark, folder))


def token_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the token ids of all documents and reports on each from the files."""
    path = new_folder(spark, "tokens")
    token_files.write_tokens(documents(spark, folder), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    return token_files.with_checksum(token_files.read_tokens(spark, path))


def subword_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes all documents, decodes their ids, and gives digests of both."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return subwords.round_trip_digests(documents(spark, folder), ranks)


def page_archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all crawled pages and reports on each record read back."""
    crawled = pages(spark, folder).select("page_id", "url", F.col("html").cast("string").cast("binary").alias("payload"))
    written = archives.write_archives(crawled, new_folder(spark, "warc"))
    return archives.read_archives(written).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, whole or slightly changed."""
    return contamination.find_leaks(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when passages that stand earlier in the corpus are removed."""
    cleaned = repeats.remove_repeats(documents(spark, folder))
    return cleaned.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("remaining")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("remaining", 256).alias("kept_sha256"),
    )
