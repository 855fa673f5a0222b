"""Rejects junk by rules on each text and by how much of it is boilerplate of its host."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geozones.llm.host_lines import BLANKS, has_words, line_hash, lines_of, with_frequent_lines
from geozones.llm.tables import free_name
from geozones.sources.tables import read_table

WINDOW = 8  # a power of two
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_LINE_SHARE = 0.1
MIN_LINE_DOCUMENTS = 3
# A document with a smaller share of its words outside frequent lines is depleted.
MIN_LEFT_PERCENT = 30


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Computes ``value`` once and hands it to ``body``."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The runs of characters other than blanks; none for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def _window_hashes(words: Column) -> Column:
    """A hash of every run of ``WINDOW`` words: neighbours are joined in pairs, fours and eights."""
    def joined(step: int) -> Callable[[Column], Column]:
        def join(hashes: Column) -> Column:
            count = F.greatest(F.size(hashes) - step, F.lit(0))
            return F.slice(F.zip_with(hashes, F.slice(hashes, step + 1, count), lambda a, b: F.xxhash64(a, b)), 1, count)
        return join

    result, width = F.transform(words, lambda w: F.xxhash64(w)), 1
    while width < WINDOW:
        result, width = _let(result, joined(width)), 2 * width
    return result


def _repeated_words(windows: Column, size: int) -> Column:
    """Words covered by windows that occur more than once, given every window's hash in order."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(pairs: Column) -> Column:
        same = F.filter(pairs, lambda p, j: F.coalesce(F.get(pairs, j - 1)["h"] == p["h"], F.lit(False))
                        | F.coalesce(F.get(pairs, j + 1)["h"] == p["h"], F.lit(False)))
        return F.sort_array(F.transform(same, lambda p: p["i"]))

    def covered(starts: Column) -> Column:
        new = F.transform(starts, lambda s, j: F.least(F.lit(size), F.coalesce(F.get(starts, j + 1) - s, F.lit(size))))
        return F.aggregate(new, F.lit(0).cast("long"), lambda total, n: total + n)

    return _let(_let(placed, repeated), covered)


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds the counts that the rules use; null and empty texts have zero of everything."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(lines_of(text), has_words)
    own_words, own_lines, own_windows = (free_name(docs, name) for name in ("_words", "_lines", "_windows"))
    measured = docs.withColumn(own_words, words_of(F.col(text_col))).withColumns({
        "n_words": F.size(own_words).cast("long"),
        "word_chars": F.char_length(F.array_join(own_words, "")).cast("long"),
        "n_symbols": (F.size(F.split(text, "[#*$%&|<>]")) - 1).cast("long"),
        own_lines: lines,
        own_windows: _window_hashes(F.col(own_words)),
    })
    return measured.withColumns({
        "n_dup_lines": (F.size(own_lines) - F.size(F.array_distinct(own_lines))).cast("long"),
        "n_repeat_words": F.when(F.size(F.array_distinct(own_windows)) < F.size(own_windows),
                                 _repeated_words(F.col(own_windows), WINDOW)).otherwise(F.lit(0).cast("long")),
    }).drop(own_words, own_lines, own_windows)


def apply_quality_rules(docs: DataFrame, host_col: str = "source", text_col: str = "text") -> DataFrame:
    """Adds the counts of ``text_measures``, ``base_failed`` and ``kept`` to every row.

    ``base_failed``: fewer than 20 words, or over 30 % of them in 8-word windows
    that the text repeats. Beyond that, lines that over a tenth of the host's
    different documents, and at least three, share are taken off, and a document
    left with under 30 % of its words is rejected too. Null texts have no words, so they fail.
    All other columns pass through; columns named like one of the results are replaced.
    """
    frequent = free_name(docs, "_frequent")
    found = text_measures(with_frequent_lines(docs, host_col, text_col, MAX_LINE_SHARE, MIN_LINE_DOCUMENTS,
                                              frequent), text_col)
    taken = F.filter(lines_of(F.col(text_col)),
                     lambda line: has_words(line) & F.array_contains(frequent, line_hash(line)))
    found = found.withColumn("n_frequent_line_words", F.when(
        F.col(frequent).isNotNull(), F.size(words_of(F.array_join(taken, "\n")))).otherwise(0).cast("long"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    left = F.col("n_words") - F.col("n_frequent_line_words")
    return found.withColumn("base_failed", failed) \
        .withColumn("kept", ~F.col("base_failed") & (100 * left >= MIN_LEFT_PERCENT * F.col("n_words"))) \
        .drop(frequent)


def documents_by_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its counts, whether it breaks a rule on its own text, and whether it stays."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source", "text")
    return apply_quality_rules(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_frequent_line_words")
