"""The corpus operators bound to the tables of a corpus folder, with production settings.

Each function takes ``(spark, folder)``.  Tokenizer files come from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import (bpe, collocations, contamination, credentials, exact, filter_audit, lines, near,
                         personal_data, spans, token_files, toxicity, warc)

#: What ends each document in token files.
END_ID = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words inside benchmark windows, and the items they come from."""
    found = contamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def held_out(key: str = "doc_id", parts: int = 3) -> Column:
    """One in ``parts`` documents, of which nothing is learned."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts == 1


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the probability that it is toxic, and its toxic passages."""
    docs = _table(spark, folder, "documents")
    model = toxicity.fit(docs, _table(spark, folder, "labels").filter(~held_out()))
    return toxicity.toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= toxicity.REJECT).cast("int").alias("predicted"),
        "passages")


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its text without runs of lines that stand earlier in the corpus."""
    return lines.drop_repeated_runs(_table(spark, folder, "documents")).select("doc_id", "n_lines", "n_removed", "text")


def byte_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its token ids and the text they decode to, as digests."""
    decoded = bpe.round_trip(_table(spark, folder, "documents"), _tokenizer("byte_bpe_multi_50k.tiktoken"))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: what its WARC record says after writing and reading the archives."""
    read = warc.read_warc(warc.write_warc(_table(spark, folder, "pages")))
    found = warc.stored(read.select("page_id", "record_type", "refers_to", F.octet_length("payload").alias("payload_bytes"),
                                    F.sha2("payload", 256).alias("payload_digest")), "pages")
    response = found.filter("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), F.struct("payload_bytes", "payload_digest").alias("first"))
    own = F.col("refers_to").isNull()
    return found.join(response, "refers_to", "left").select(
        "page_id", F.when(own, F.col("payload_bytes")).otherwise(F.col("first.payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(own, F.col("payload_digest")).otherwise(F.col("first.payload_digest")).alias("payload_digest"),
        "record_type", "refers_to")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the group of near copies that it belongs to."""
    return near.near_duplicates(_table(spark, folder, "documents"), percent=85)


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: where its token ids stand in the written files, and their checksum."""
    files = token_files.write_token_files(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), END_ID)
    return token_files.read_token_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: which of the documents with the same text stays."""
    docs = _table(spark, folder, "documents").select(
        "doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    groups = exact.duplicate_groups(_table(spark, folder, "documents"))
    return exact.decided(docs, groups, "doc_id").select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"), "text_sha256")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: e-mail and IP addresses, card and phone numbers, and other personal data."""
    found = personal_data.personal_data(_table(spark, folder, "documents"))
    kinds = personal_data.KINDS[:4]
    base = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *(_count(kind) for kind in kinds), F.sha2(spans.listed(base), 256).alias("base_sha256"),
                        spans.listed(F.col("spans")).alias("spans"))


def credential_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: credentials, how many of them look live, and for each how widely it is copied."""
    docs = _table(spark, folder, "documents")
    found = credentials.credentials(docs, F.concat_ws("/", "source", "lang"), F.col("source"))
    kinds = credentials.KINDS[:3]
    base = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *(_count(kind) for kind in kinds), F.sha2(spans.listed(base), 256).alias("base_sha256"),
                        spans.listed(F.col("spans")).alias("spans"),
                        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
                        F.transform("spans", lambda s: s.dropFields("kind", "start", "end")).alias("judgements"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Per language, order of five document filters and step: what the step removes, and its Shapley value."""
    return filter_audit.audit(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Per language: the phrases of two or three words that stand together most against chance."""
    return collocations.collocations(_table(spark, folder, "documents")).withColumnRenamed("part", "lang")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
