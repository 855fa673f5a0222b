"""Columns that the text operators don't know come back as they were. All rows are made up for these tests."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from geozones.llm import decontamination, line_dedup, near_duplicates, quality_rules, toxicity

#: Names that operators use for values of their own, and awkward ones.
EXTRA = ("_host", "_boilerplate", "_left", "_kept", "_frequent", "_words", "_lines", "_windows", "_copy", "doc", "bucket",
         "component", "first", "bands", "document", "line", "total", "a.b", "of a")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, f"All rights kept here.\nword{i} " + " ".join(f"w{i}x{j}" for j in range(40)), "site") for i in range(12)]
    rows += [(20, None, None), (21, "", "site"), (22, rows[0][1], "site")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return df.select("*", *[F.concat(F.lit(name), "doc_id").alias(name) for name in EXTRA]).persist()


def extras(df):
    return {r["doc_id"]: tuple(r[name] for name in EXTRA) for r in df.collect()}


OPERATORS = {
    "lines": line_dedup.drop_boilerplate_lines,
    "rules": quality_rules.apply_quality_rules,
    "near duplicates": near_duplicates.drop_near_duplicates,
    "decontamination": lambda d: decontamination.remove_contaminated(d, d.limit(0).withColumn("item_id", F.lit(""))),
    "toxicity": lambda d: toxicity.drop_toxic(d, toxicity.fit(d.limit(0).withColumn("label", F.lit(0.0)))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_pass_through(docs, name):
    result = OPERATORS[name](docs)
    want = extras(docs)
    if name == "near duplicates":
        del want[22]
    assert extras(result) == want
    assert result.columns[:len(docs.columns)] == docs.columns


def test_results_replace_columns_of_their_name(docs):
    named = docs.select("doc_id", "text", "source", *[F.lit("own").alias(c) for c in ("lines_dropped", "n_words", "kept")])
    assert {r["lines_dropped"] for r in line_dedup.drop_boilerplate_lines(named).collect()} == {0, 1}
    assert {r["kept"] for r in quality_rules.apply_quality_rules(named).collect()} == {True, False}


def write(base, **tables):
    for name, table in tables.items():
        table.write.parquet(f"{base}/{name}.parquet")


def test_pipeline_with_odd_rows(spark, docs, tmp_path):
    labels = spark.createDataFrame([(i, 0) for i in range(12)], "doc_id long, toxic int")
    write(tmp_path, labels=labels, documents=docs.withColumn("n_chars", F.length("text").cast("long")),
          benchmark=spark.createDataFrame([("leak", " ".join(f"w3x{j}" for j in range(40)))], "item_id string, text string"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # 3 holds the benchmark item and 22 repeats 0; null and empty texts are an end mark each.
    assert {r["doc_id"] for r in packed} == {*range(12), 20, 21} - {3}
    assert {r["doc_id"]: list(r["ids"]) for r in packed if r["doc_id"] > 12} == {20: [0], 21: [0]}


def test_pipeline_without_documents(spark, docs, tmp_path):
    write(tmp_path, labels=spark.createDataFrame([], "doc_id long, toxic int"),
          documents=docs.withColumn("n_chars", F.length("text").cast("long")).limit(0),
          benchmark=spark.createDataFrame([], "item_id string, text string"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
