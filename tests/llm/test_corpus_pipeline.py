"""Stages of the corpus pipeline."""

import corpus_pipeline
from attemptflow.llm import quality_classifier
from attemptflow.session import new_run_dir


def test_documents_that_the_classifier_rejects_are_dropped(spark, data_root):
    folder = str(data_root / "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = quality_classifier.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    accepted = quality_classifier.score_quality(docs, model).where("predicted = 1")
    kept = corpus_pipeline.pass_quality_classifier(spark, docs, folder)
    assert {r.doc_id for r in kept.select("doc_id").collect()} == {r.doc_id for r in accepted.collect()}


def test_documents_stay_when_nothing_is_labelled(spark):
    folder = new_run_dir(spark, "test")
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    assert corpus_pipeline.pass_quality_classifier(spark, docs, folder).count() == 2
