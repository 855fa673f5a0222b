"""The classifiers on documents they did not learn from."""

import os

from pyspark.sql import functions as F

from geozones.llm import quality_classifier, toxicity


def accuracy(spark, scored, base_dir, label):
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where(F.col(label).isNotNull())
    judged = scored.where("held_out").join(labels, "doc_id")
    return judged.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]


def test_quality_of_held_out_documents(spark, sf_mid):
    assert accuracy(spark, quality_classifier.documents_by_quality(spark, sf_mid), sf_mid, "quality") >= 0.9


def test_toxicity_of_held_out_documents(spark, sf_mid):
    # Smaller tables have too few toxic documents to learn their words from.
    sf_large = os.path.join(os.path.dirname(sf_mid), "sf0.1")
    assert accuracy(spark, toxicity.documents_by_toxicity(spark, sf_large), sf_large, "toxic") >= 0.95


def test_learning_needs_both_labels(spark):
    one_label = spark.createDataFrame([("some text", 1.0), (None, 1.0)], "text string, label double")
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    for module, score in ((quality_classifier, quality_classifier.quality_scores), (toxicity, toxicity.toxicity_scores)):
        assert all(r["score"] > 0.9 for r in score(docs, module.fit(one_label)).collect())
        assert all(0 <= r["score"] <= 1 for r in score(docs, module.fit(one_label.limit(0))).collect())
