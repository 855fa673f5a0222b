"""Removes passages of 35 or more words that also stand elsewhere, with prefix-partitioned suffix trees.

A suffix tree of the whole corpus has an internal node 35 words deep for every
passage to remove. It is built in parts that fit in memory:

1. Every 35-word window contains an anchor: the 16 words in it whose hash is
   least. Equal windows have equal anchors in equal places. Anchors that occur
   once are leaves close to the root, so their windows are settled.
2. The windows around the others are sent where their anchor's words lead, and
   each such group becomes a subtree of its own.
3. A group too large for one task takes a longer prefix: the whole window. Its
   groups are then nodes 35 words deep themselves and only need counting.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geozones.llm import tables
from geozones.llm import text_hashing as th
from geozones.operators.lookups import lookup_join
from geozones.sources.tables import read_table

WINDOW = 35
ANCHOR = 16
# Most stretches of text in one subtree; with more, the prefix grows. A stretch holds about ten suffixes,
# so the largest subtree takes about 100 MB.
SUBTREE_STRETCHES = 20_000

_PLACE_BITS = np.uint64(26)

# Tables in between hold each passage several times, so they are packed tightly.
written = functools.partial(tables.written, compression="zstd")


def _anchor_runs(words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(prefix, first, last)``: anchors' hashes and the range of window starts that each one serves."""
    inside = np.flatnonzero(th.whole_windows(at, WINDOW))
    if not len(inside):
        return np.zeros(0, np.uint64), inside, inside
    prefixes = th.window_hashes(words, ANCHOR)
    least = (prefixes >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(prefixes), dtype=np.uint64)
    width, reach = 1, WINDOW - ANCHOR + 1
    while width < reach:  # least of `width` neighbours, then of more
        step = min(width, reach - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    anchor = (least[inside] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    begins = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1] + 1)))
    return prefixes[anchor[begins]], inside[begins], inside[np.append(begins[1:], len(inside)) - 1]


def _anchors(batches):
    for batch in batches:
        for row, data, offsets in th.text_chunks(batch.column(1)):
            starts, ends, at = th.split_words(data, offsets)
            prefix, first, _ = _anchor_runs(th.word_hashes(data, starts, ends), at)
            docs = batch.column(0).take(pa.array(row + np.searchsorted(at, first, "right") - 1))
            yield pa.RecordBatch.from_arrays([pa.array(prefix.view(np.int64)), docs], ["prefix", "doc"])


def _shared(batches):
    """Rows, sorted by prefix, whose neighbour has the same one.

    The outermost rows of each batch pass too, as their neighbours are elsewhere.
    """
    for batch in batches:
        prefix = batch.column(0).to_numpy()
        same = prefix[1:] == prefix[:-1]
        yield batch.filter(pa.array(np.append(True, same) | np.append(same, True)))


def _stretches(batches):
    """The words that windows around shared anchors cover, a row for each anchor."""
    for batch in batches:
        rows: list[tuple] = []
        for k, (text, shared) in enumerate(zip(batch.column(1), batch.column(2))):
            text = text.as_py()
            words = text.encode("utf-8").split()
            for _, data, offsets in th.text_chunks(pa.array([text])):
                starts, ends, at = th.split_words(data, offsets)
                prefix, first, last = _anchor_runs(th.word_hashes(data, starts, ends), at)
                prefix = prefix.view(np.int64)
                for i in np.flatnonzero(np.isin(prefix, shared.values.to_numpy())).tolist():
                    rows.append((prefix[i], k, first[i], b" ".join(words[first[i]:last[i] + WINDOW])))
        prefix, of, first, stretch = zip(*rows) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays([
            pa.array(prefix, pa.int64()), batch.column(0).take(pa.array(of, pa.int64())), pa.array(first, pa.int32()),
            pa.array(stretch, pa.binary())], ["prefix", "doc", "first", "stretch"])


def window_suffixes(stretch: bytes) -> Iterator[bytes]:
    """The suffixes of ``stretch``, each cut to a window."""
    begin, end = 0, -1
    for _ in range(WINDOW):
        end = stretch.find(b" ", end + 1)
    while end >= 0:
        yield stretch[begin:end]
        begin, end = stretch.find(b" ", begin) + 1, stretch.find(b" ", end + 1)
    yield stretch[begin:]


def deep_suffixes(stretches: list[bytes]) -> list[tuple[int, int]]:
    """``(stretch, place)`` of all suffixes below internal nodes at least a window deep.

    In sorted order, the words that neighbours share are the depth of the node that joins them.
    """
    suffixes = sorted((suffix, i, k) for i, stretch in enumerate(stretches)
                      for k, suffix in enumerate(window_suffixes(stretch)))
    found = set()
    for (one, *first), (two, *second) in zip(suffixes, suffixes[1:]):
        if one == two:
            found |= {tuple(first), tuple(second)}
    return sorted(found)


def _subtrees(batches):
    """Starts of repeated windows in the stretches without copies; rows arrive sorted by prefix.

    Stretches with copies repeat as a whole, so here they only show what else repeats.
    """
    def grown(group: list[tuple]):
        places: dict[int, set[int]] = {}
        if len(group) > 1 or group[0][4].count(b" ") >= WINDOW:
            for i, k in deep_suffixes([g[4] for g in group]):
                places.setdefault(i, set()).add(group[i][3] + k)
        return [(group[i][2], sorted(at)) for i, at in places.items() if group[i][1] == 1]

    group: list[tuple] = []
    kind = None
    for batch in batches:
        kind, found = batch.schema.field(2).type, []
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if group and row[0] != group[0][0]:
                found += grown(group)
                group = []
            group.append(row)
        yield _starts(found, kind)
    if group:
        yield _starts(grown(group), kind)


def _starts(found: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], kind),
                                       pa.array([f[1] for f in found], pa.list_(pa.int32()))], ["doc", "starts"])


def _windows(batches):
    for batch in batches:
        rows = [(i, first + place, hashlib.blake2b(suffix, digest_size=16).digest())
                for i, (first, stretch) in enumerate(zip(batch.column(3).to_pylist(), batch.column(4).to_pylist()))
                for place, suffix in enumerate(window_suffixes(stretch))]
        of, start, node = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([
            *(batch.column(i).take(pa.array(of, pa.int64())) for i in (1, 2)), pa.array(start, pa.int32()),
            pa.array(node, pa.binary())], ["copies", "doc", "start", "node"])


def repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text, starts)`` for documents with repeated 35-word windows: the word places where these start.

    Words are runs of characters other than blanks, compared as they are. A
    window counts as repeated if the same words start anywhere else, in the same
    document too. Null texts have no words. Ids must be unique and not null.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text")) \
        .where(F.col("text").isNotNull())
    # Sorted by document too, so a passage found everywhere is dealt to several tasks.
    shared = rows.mapInArrow(_anchors, f"prefix bigint, doc {kind}").repartitionByRange("prefix", "doc") \
        .sortWithinPartitions("prefix").mapInArrow(_shared, f"prefix bigint, doc {kind}")
    suspects = written(rows.join(shared.groupBy("doc").agg(F.collect_set("prefix").alias("shared")), "doc"), "suspects")
    stretches = written(suspects.select("doc", "text", "shared").mapInArrow(
        _stretches, f"prefix bigint, doc {kind}, first int, stretch binary"), "stretches")
    # Equal stretches are one from here on, so a passage copied everywhere costs no more than one copied once.
    texts = written(stretches.groupBy("prefix", "stretch").agg(
        F.count("*").alias("copies"), F.min("doc").alias("doc"), F.min("first").alias("first"))
        .select("prefix", "copies", "doc", "first", "stretch"), "different-stretches")
    large = written(texts.groupBy("prefix").count().where(F.col("count") > SUBTREE_STRETCHES)
                    .select("prefix", F.lit(True).alias("large")), "large-prefixes")
    if large.isEmpty():
        small, found = texts, None
    else:
        split = lookup_join(texts, large, ["prefix"], "doc", "left").select(*texts.columns, "large")
        small = split.where(F.col("large").isNull()).drop("large")
        windows = split.where(F.col("large")).drop("large").mapInArrow(
            _windows, f"copies bigint, doc {kind}, start int, node binary")
        deep = windows.groupBy("node").agg(F.sum("copies").alias("ends")).where(F.col("ends") > 1).select("node")
        found = lookup_join(windows.where(F.col("copies") == 1), deep, ["node"], "doc") \
            .select("doc", F.array("start").alias("starts"))
    subtrees = small.repartition("prefix").sortWithinPartitions("prefix").mapInArrow(
        _subtrees, f"doc {kind}, starts array<int>")
    # Every window of a stretch with copies is repeated.
    key = F.unhex(F.md5("stretch"))
    windows_in = F.size(F.split(F.col("stretch").cast("string"), " ")) - WINDOW
    whole = lookup_join(stretches.select(key.alias("key"), "doc", "first", (F.col("first") + windows_in).alias("last")),
                        texts.where(F.col("copies") > 1).select(key.alias("key")).distinct(), ["key"], "doc") \
        .select("doc", F.sequence("first", "last").alias("starts"))
    found = subtrees.unionByName(whole) if found is None else subtrees.unionByName(whole).unionByName(found)
    starts = found.groupBy("doc").agg(F.flatten(F.collect_list("starts")).alias("starts"))
    return suspects.select("doc", "text").join(starts, "doc").withColumnRenamed("doc", id_col)


def _cut(batches):
    for batch in batches:
        totals, removed, kept = [], [], []
        for text, starts in zip(batch.column(1), batch.column(2)):
            words = (text.as_py() or "").encode("utf-8").split()
            edges = np.zeros(len(words) + 1, dtype=np.int64)
            if starts.is_valid and len(starts.values):
                places = np.unique(starts.values.to_numpy())
                edges[places] += 1
                edges[places + WINDOW] -= 1
                gone = np.cumsum(edges[:-1]) > 0
                left = [w for w, out in zip(words, gone.tolist()) if not out]
            else:
                left = words
            totals.append(len(words))
            removed.append(len(words) - len(left))
            kept.append(b" ".join(left).decode("utf-8"))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                                          pa.array(kept, pa.string())], ["doc", "n_words", "n_removed", "text"])


def cut_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                starts_col: str | None = "starts") -> DataFrame:
    """``(id, n_words, n_removed, text)``: the words outside the windows at ``starts_col``, joined by single spaces."""
    starts = F.col(starts_col) if starts_col else F.lit(None).cast("array<int>")
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"), starts.alias("starts"))
    kind = rows.schema["doc"].dataType.simpleString()
    return rows.mapInArrow(_cut, f"doc {kind}, n_words bigint, n_removed bigint, text string") \
        .withColumnRenamed("doc", id_col)


def documents_without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its words, how many stand in repeated passages, and a digest of the rest."""
    docs = read_table(spark, base_dir, "documents")

    def digest(cut: DataFrame) -> DataFrame:
        return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))

    changed = digest(cut_windows(repeated_windows(docs))).select(
        "doc_id", F.col("n_removed").alias("removed"), F.col("kept_sha256").alias("left"))
    # Most texts lose nothing; they are digested where they lie.
    return digest(cut_windows(docs, starts_col=None)).join(changed, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("removed", "n_removed").alias("n_removed"),
        F.coalesce("left", "kept_sha256").alias("kept_sha256"))
