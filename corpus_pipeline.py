"""Turns a table of raw documents into packed training sequences.

Each stage works on all that the one before it kept. Its result is written as
Parquet and read again, so a failure costs one stage.

Documents with null or empty texts pass every stage and end as a piece that
holds the end mark alone. Of repeated texts, near-duplicate removal keeps the
one with the least ``doc_id``, which must be unique. Extra columns pass through
all stages but the last. No documents give no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geozones.llm import decontamination, line_dedup, near_duplicates, packing, toxicity
from geozones.llm.tables import written
from geozones.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Learns toxicity from the labelled documents and rejects those that score high."""
    machine = toxicity.learned(docs, read_table(spark, base_dir, "labels"), F.lit(True))
    return toxicity.drop_toxic(docs, machine)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cuts the lines that many documents of a source share; every document stays."""
    return line_dedup.drop_boilerplate_lines(docs, count_col=None).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Removes documents that hold benchmark passages."""
    return decontamination.remove_contaminated(docs, read_table(spark, base_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenises what is left and packs it into sequences."""
    return packing.pack(packing.token_pieces(docs, with_ids=True))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents of ``base_dir``: each packed piece of a document with its token ids and place."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
