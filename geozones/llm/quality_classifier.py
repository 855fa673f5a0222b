"""Scores text quality with a sparse ensemble of rules.

Shallow trees over a few statistics of the text propose rules: each path from a
root is a conjunction of comparisons. A logistic regression with a lasso penalty
weighs them and sets most weights to zero. What is left becomes one Spark column
expression, so scoring runs inside the scan like any other projection.
"""

from __future__ import annotations

import functools
import operator
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geozones.llm.labelled import fold, training_sample
from geozones.llm.quality_rules import words_of
from geozones.llm.tables import written
from geozones.sources.tables import read_table

# Most labelled documents that an ensemble is fitted on.
TRAINING_ROWS = 10_000
ACCEPT_SCORE = 0.3

STATISTICS = ("n_words", "word_length", "symbol_share", "mark_share", "upper_share", "digit_share", "new_word_share",
              "new_line_share", "lone_symbol_share")


@dataclass(frozen=True)
class Comparison:
    statistic: str
    above: bool
    limit: float


@dataclass(frozen=True)
class Rule:
    """Holds if all comparisons do, and then adds ``weight`` to the log-odds."""

    comparisons: tuple[Comparison, ...]
    weight: float = 0.0

    def column(self) -> Column:
        return functools.reduce(operator.and_, [
            F.col(c.statistic) > c.limit if c.above else F.col(c.statistic) <= c.limit for c in self.comparisons])


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    rules: tuple[Rule, ...]

    def score(self) -> Column:
        """From 0 to 1, over rows that have the ``STATISTICS``."""
        total = F.lit(self.intercept)
        for rule in self.rules:
            total = total + F.when(rule.column(), rule.weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds the ``STATISTICS`` of each text; all are 0 for null and empty texts."""
    text = F.coalesce(F.col(text_col), F.lit(""))

    def found(pattern: str) -> Column:
        return F.size(F.split(text, pattern)) - 1

    def share(part: Column, whole: Column) -> Column:
        return F.when(whole > 0, part / whole).otherwise(0.0)

    lines = F.split(text, "\\n")
    counted = docs.withColumns({"_words": words_of(F.col(text_col)), "_lines": lines, "_chars": F.char_length(text)})
    n_words = F.size("_words")
    return counted.withColumns({
        "n_words": n_words.cast("double"),
        "word_length": share(F.col("_chars"), n_words),
        "symbol_share": share(found(r"[#*$%&|<>]"), F.col("_chars")),
        "mark_share": share(found(r"[!?]"), F.col("_chars")),
        "upper_share": share(found(r"[A-Z]"), F.col("_chars")),
        "digit_share": share(found(r"[0-9]"), F.col("_chars")),
        "new_word_share": share(F.size(F.array_distinct("_words")), n_words),
        "new_line_share": share(F.size(F.array_distinct("_lines")), F.size("_lines")),
        "lone_symbol_share": share(found(r" [^\p{L}\p{N}]+ "), n_words),
    }).drop("_words", "_lines", "_chars")


def _tree_rules(node, path: tuple[Comparison, ...] = ()) -> list[Rule]:
    """A rule for each node below ``node``, a node of a fitted tree."""
    rules = [Rule(path)] if path else []
    if node.subtreeDepth():
        split = node.split()
        name, limit = STATISTICS[split.featureIndex()], float(split.threshold())
        rules += _tree_rules(node.leftChild(), (*path, Comparison(name, False, limit)))
        rules += _tree_rules(node.rightChild(), (*path, Comparison(name, True, limit)))
    return rules


def fit(sample: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.001, seed: int = 11) -> RuleEnsemble:
    """Fits on ``(text, label)`` rows.

    Without rows of both labels, every text scores the share of ones (0.5 without rows).
    """
    rows = written(with_statistics(sample).select("label", *STATISTICS), "quality-sample")
    share = rows.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        return RuleEnsemble({None: 0.0, 0.0: -20.0, 1.0: 20.0}[share], ())
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(rows).cache()
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, subsamplingRate=0.7).fit(vectors)
    vectors.unpersist()
    rules = list(dict.fromkeys(r for tree in forest.trees for r in _tree_rules(tree._call_java("rootNode"))))
    held = rows.select("label", F.array(*[r.column().cast("double") for r in rules]).alias("held"))
    held = held.select("label", *[F.col("held")[i].alias(f"r{i}") for i in range(len(rules))])
    held = VectorAssembler(inputCols=held.columns[1:], outputCol="features").transform(held) \
        .select("label", "features").cache()
    model = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(held)
    held.unpersist()
    return RuleEnsemble(float(model.intercept), tuple(
        Rule(r.comparisons, float(w)) for r, w in zip(rules, model.coefficients.toArray()) if w))


def learned(docs: DataFrame, labels: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text",
            label_col: str = "quality", rows: int = TRAINING_ROWS) -> RuleEnsemble:
    """An ensemble fitted on at most ``rows`` of the labelled documents in ``learn_from``."""
    return fit(training_sample(docs, labels, id_col, text_col, label_col, learn_from, rows))


def quality_scores(docs: DataFrame, ensemble: RuleEnsemble, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)`` for every row, higher for better texts; null texts score as empty ones."""
    rows = with_statistics(docs.select(F.col(id_col).alias("_doc"), F.col(text_col).cast("string").alias("text")))
    return rows.select(F.col("_doc").alias(id_col), ensemble.score().alias("score"))


def documents_by_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality; a fifth of the ids is held out of learning to judge the scores by."""
    docs, held_out = read_table(spark, base_dir, "documents"), fold("doc_id", 5) == 0
    ensemble = learned(docs, read_table(spark, base_dir, "labels"), ~held_out)
    return quality_scores(docs, ensemble).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= ACCEPT_SCORE).cast("int").alias("predicted"))
