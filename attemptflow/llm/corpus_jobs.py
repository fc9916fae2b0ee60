"""The corpus operators applied to a folder of tables.

Each function takes the session and the folder and returns its full result.
Tokenizer files are looked up in the folder that ``TOKENIZER_DIR`` names, and
the key for pseudonyms in ``PSEUDONYM_KEY``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from attemptflow.llm import (collision_search, curriculum, hard_negatives, near_duplicates, packing, piece_encoding,
                             pseudonyms, quality_classifier, quality_rules, role_repair, secret_ledger,
                             url_reputation, whitening)
from attemptflow.session import new_run_dir
from attemptflow.sources.tables import read_table

# Hosts and paths whose verdict is settled by hand.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow",
             "com/de/": "block"}
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key() -> str:
    return os.environ.get("PSEUDONYM_KEY", "attemptflow")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every crawled url.

    The last number in a url's path names the document made from the page, and
    that document's quality label is the page's outcome.
    """
    pages = read_table(spark, tables_dir, "pages")
    labels = read_table(spark, tables_dir, "labels").groupBy("doc_id").agg(F.max("quality").alias("good"))
    number = F.regexp_extract(url_reputation.url_path(F.col("url")), r"/([0-9]{1,18})[^/0-9]*/?$", 1)
    outcomes = pages.select("url", number.alias("number")).selectExpr(
        "url", "try_cast(nullif(number, '') as bigint) AS doc_id")
    return url_reputation.judge_urls(pages, outcomes.join(labels, "doc_id", "left"), URL_RULES)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, each content scanned once, with counts and digests per document."""
    docs = read_table(spark, tables_dir, "documents").select(F.col("doc_id").alias("path"), "text")
    found = secret_ledger.scan_history(docs, f"{new_run_dir(spark, 'secrets')}/ledger")
    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(F.col("path").alias("doc_id"), count("assign"), count("access"), count("hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and the one document of each group to keep."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"))


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal values replaced by pseudonyms of their format."""
    return pseudonyms.pseudonymise(read_table(spark, tables_dir, "documents"), pseudonym_key())


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file(BYTE_RANKS))


def repaired_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All conversations with legal roles, as rendered turns."""
    return role_repair.repair_roles(read_table(spark, tables_dir, "conversations"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and a verdict for every document."""
    return quality_rules.judge_quality(read_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, from labels of three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    unseen = quality_classifier.held_out(F.col("doc_id"))
    model = quality_classifier.fit(docs, read_table(spark, tables_dir, "labels").where(~unseen))
    scored = quality_classifier.score_quality(docs, model)
    return scored.select("doc_id", unseen.alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, among all vectors."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return collision_search.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text they decode to."""
    encoded = piece_encoding.encode_documents(read_table(spark, tables_dir, "documents"), tokenizer_file(PIECE_MODEL))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first four whitened components of every vector."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings")).withColumn(
        "deviation", F.expr("try_cast(deviation AS bigint)"))


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth vector, with a seventh of the labels moved on by one."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, tables_dir, "embeddings").withColumn("label", moved)
    return hard_negatives.mine_negatives(vectors, F.col("vec_id") % 50 == 0)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a curriculum over all sources takes of every document, in the order of first reading."""
    mix = curriculum.mix_sources(read_table(spark, tables_dir, "documents"))
    return mix.orderBy(F.try_element_at("takes", F.lit(1))["position"].asc_nulls_last(), "doc_id").select(
        "doc_id", "size", "source_size", "target", "taken", F.col("takes")["position"].alias("positions"))
