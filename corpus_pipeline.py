"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before kept and the
folder of tables, and returns what it keeps. All stages but the last return the
columns of ``documents``. ``run`` writes every stage's result as Parquet and
starts the next one from it, so a stage survives lost executors and the files
show what each one did.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from attemptflow.llm import corpus_jobs, near_duplicates, packing, pseudonyms, quality_classifier, quality_rules
from attemptflow.llm.staging import staged
from attemptflow.sources.tables import read_table


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose id is in ``kept``, each once."""
    return docs.join(kept.select("doc_id").distinct(), "doc_id", "left_semi").select(docs.columns)


def pass_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return _only(docs, quality_rules.judge_quality(docs).where("kept"))


def pass_quality_classifier(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that a model fitted on the labels rejects; without labels all stay."""
    model = quality_classifier.fit(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    if not any(model.weights):
        return docs
    return _only(docs, quality_classifier.score_quality(docs, model).where("predicted = 1"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return _only(docs, near_duplicates.near_duplicates(docs).where("kept"))


def replace_personal_values(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal numbers, dates and addresses by pseudonyms."""
    return pseudonyms.pseudonymise(docs, corpus_jobs.pseudonym_key()).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the documents into training sequences."""
    return packing.pack_documents(docs, corpus_jobs.tokenizer_file(corpus_jobs.BYTE_RANKS))


STAGES = [
    ("quality rules", pass_quality_rules),
    ("quality classifier", pass_quality_classifier),
    ("near duplicates", drop_near_duplicates),
    ("personal values", replace_personal_values),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
