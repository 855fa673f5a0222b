"""Groups near-duplicate documents with MinHash and confirms every link on the full shingle sets.

A signature comes from one hash of each shingle: the hashes are dealt to bins
and each bin keeps its least. Empty bins borrow from others by a fixed random
order (optimal densification). Bands of a signature name buckets. A bucket of m
documents proposes a star of m - 1 pairs instead of all pairs.

A star misses a link between two documents that both differ from its centre. So
buckets whose documents are still in different groups propose one more star
around another centre, between groups only, until a round finds no new link.
What the stars may have missed in buckets that still hold several groups, such
as those of a shared template, is then searched exactly: two similar sets share
one of their rarest shingles, and a template's shingles are not among these.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geozones.llm import text_hashing as th
from geozones.llm.tables import without_ids, written
from geozones.operators.components import components
from geozones.operators.lookups import lookup_join
from geozones.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_PERCENT = 75
BINS = 128
# At a similarity of 0.75, 32 bands of 4 bins miss a pair once in 200,000.
BAND_BINS = 4

_BIN_EDGES = np.arange(1, BINS, dtype=np.uint64) << np.uint64(64 - BINS.bit_length() + 1)
_BORROW = np.argsort(th.mix(np.arange(BINS * BINS, dtype=np.uint64)).reshape(BINS, BINS), axis=1)
_BANDS = np.arange(BINS // BAND_BINS, dtype=np.uint64)


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def _shingle_sets(column: pa.Array):
    """Yields the sorted distinct shingle hashes of each text in turn."""
    for _, data, offsets in th.text_chunks(column, lower=True):
        starts, ends, at = th.split_words(data, offsets)
        words = th.word_hashes(data, starts, ends)
        shingles = th.window_hashes(words, SHINGLE_WORDS)
        for first, after in zip(at[:-1].tolist(), at[1:].tolist()):
            if after - first >= SHINGLE_WORDS:
                yield np.unique(shingles[first:after - SHINGLE_WORDS + 1])
            else:
                yield th.window_hashes(words[first:after], after - first) if after > first else words[:0]


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """The bucket of each band for a sorted, non-empty set of hashes."""
    first = np.concatenate(([0], np.searchsorted(shingles, _BIN_EDGES)))
    filled = first < np.append(first[1:], len(shingles))
    least = shingles[np.minimum(first, len(shingles) - 1)]
    empty = np.flatnonzero(~filled)
    if len(empty):
        order = _BORROW[empty]
        least[empty] = least[order[np.arange(len(empty)), filled[order].argmax(axis=1)]]
    return th.mix(th.window_hashes(least.reshape(-1, BAND_BINS).T, BAND_BINS)[0] + _BANDS)


def _sign(batches):
    for batch in batches:
        sizes, one, two, bands = [], [], [], []
        for shingles in _shingle_sets(batch.column(1)):
            sizes.append(len(shingles))
            one.append(np.add.reduce(th.mix(shingles)))
            two.append(np.bitwise_xor.reduce(shingles))
            bands.append(_signed(band_keys(shingles)) if len(shingles) else np.zeros(0, np.int64))
        ids = [pa.array(_signed(np.array(x, dtype=np.uint64))) for x in (one, two)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *ids,
                                          pa.array(bands, pa.list_(pa.int64()))],
                                         ["doc", "n_shingles", "set_sum", "set_xor", "bands"])


def _full_sets(batches):
    for batch in th.parts(batches):
        sets = [shingles.tobytes() for shingles in _shingle_sets(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["doc", "shingles"])


def _single_shingles(batches):
    for batch in batches:
        for row, shingles in enumerate(batch.column(2)):
            shingles = pa.Array.from_buffers(pa.int64(), len(shingles.as_buffer()) // 8, [None, shingles.as_buffer()])
            same = pa.array(np.full(len(shingles), row))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(same), batch.column(1).take(same), shingles],
                                             ["doc", "component", "shingle"])


def _confirm(batches, percent):
    for batch in batches:
        keep = []
        for one, two in zip(batch.column(2), batch.column(3)):
            one, two = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (one, two))
            if len(one) > len(two):
                one, two = two, one
            common = int((two[np.minimum(np.searchsorted(two, one), len(two) - 1)] == one).sum())
            keep.append(100 * common >= percent * (len(one) + len(two) - common))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``(of_a, of_b)``: groups joined by those of the ``pairs`` that are similar enough, by their whole sets."""
    kind = pairs.schema["a"].dataType.simpleString()
    one = sets.select(F.col("doc").alias("a"), F.col("n_shingles").alias("n_a"), F.col("shingles").alias("one"))
    two = sets.select(F.col("doc").alias("b"), F.col("n_shingles").alias("n_b"), F.col("shingles").alias("two"))
    return pairs.join(two, "b").join(one, "a") \
        .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")) \
        .select("of_a", "of_b", "one", "two") \
        .mapInArrow(lambda batches: _confirm(batches, percent), f"of_a {kind}, of_b {kind}")


def _star_pairs(entries: DataFrame, groups: DataFrame, turn: int) -> DataFrame:
    """In each bucket that holds several groups, one document paired with those outside its group.

    Pairs are ``(a, of_a, b, of_b)``: two documents and their groups.

    The first turn takes the least document, each later one another at random.
    """
    placed = entries.join(groups, "doc")
    order = F.xxhash64("doc", "bucket", F.lit(turn)) if turn else F.col("doc")
    centers = placed.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("greatest"),
                                           F.min_by(F.struct("doc", "component"), order).alias("c")) \
        .where(F.col("least") != F.col("greatest")).select("bucket", "c")
    pairs = lookup_join(placed, centers, ["bucket"], "doc").where(F.col("c.component") != F.col("component"))
    first = F.col("doc") < F.col("c.doc")
    return pairs.select(F.least("doc", "c.doc").alias("a"),
                        F.when(first, F.col("component")).otherwise(F.col("c.component")).alias("of_a"),
                        F.greatest("doc", "c.doc").alias("b"),
                        F.when(first, F.col("c.component")).otherwise(F.col("component")).alias("of_b")).distinct()


def _rare_shingle_pairs(entries: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Every pair that can be similar enough between groups that still meet in a bucket, as in ``_star_pairs``.

    With the shingles of all sets in one order, rarest first, the first one that
    two sets share has all others they share behind it. So it pairs them only if
    enough shingles are left from there on in both.
    """
    kind = groups.schema["doc"].dataType.simpleString()
    placed = entries.join(groups, "doc")
    # The first star has compared both documents of a bucket of two.
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("greatest"),
                                         F.count("*").alias("docs")) \
        .where((F.col("least") != F.col("greatest")) & (F.col("docs") > 2)).select("bucket")
    open_docs = lookup_join(placed, mixed, ["bucket"], "doc").select("doc", "component").distinct()
    held = written(sets.join(open_docs, "doc").select("doc", "component", "shingles")
                   .mapInArrow(_single_shingles, f"doc {kind}, component {kind}, shingle bigint"), "single-shingles")
    # Shingles of one group only can't link it to another.
    shared = held.groupBy("shingle").agg(F.count("*").alias("holders"), F.min("component").alias("least"),
                                         F.max("component").alias("greatest")) \
        .where(F.col("least") != F.col("greatest")).select("shingle", "holders")
    ordered = lookup_join(held, shared, ["shingle"], "doc").groupBy("doc", "component") \
        .agg(F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("shared")) \
        .join(sets.select("doc", "n_shingles"), "doc")
    starts = ordered.select("doc", "component", "n_shingles", F.size("shared").alias("n"),
                            F.posexplode("shared").alias("at", "s")) \
        .select("doc", "component", "n_shingles", "s.shingle", (F.col("n") - F.col("at")).alias("rest")) \
        .where(100 * F.col("rest") >= percent * F.col("n_shingles"))
    starts = written(starts, "rare-shingles")
    # The smaller set of a pair needs more of its shingles in common than the larger one.
    small = starts.where((100 + percent) * F.col("rest") >= 2 * percent * F.col("n_shingles")) \
        .select("shingle", *[F.col(c).alias(f"small_{c}") for c in ("doc", "component", "n_shingles", "rest")])
    first = F.col("doc") < F.col("small_doc")
    return lookup_join(starts, small, ["shingle"], "doc").where(
        (F.col("component") != F.col("small_component"))
        & (F.struct("small_n_shingles", "small_doc") < F.struct("n_shingles", "doc"))
        & ((100 + percent) * F.least("rest", "small_rest")
           >= percent * (F.col("n_shingles") + F.col("small_n_shingles")))) \
        .select(F.least("doc", "small_doc").alias("a"),
                F.when(first, F.col("component")).otherwise(F.col("small_component")).alias("of_a"),
                F.greatest("doc", "small_doc").alias("b"),
                F.when(first, F.col("small_component")).otherwise(F.col("component")).alias("of_b")).distinct()


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` after joining those that ``links`` connect; only linked groups take part in the search."""
    ends = links.select(F.explode(F.array("of_a", "of_b")).alias("component"))
    joined = components(ends, links, "component", "of_a", "of_b").toDF("component", "merged")
    return written(lookup_join(groups, joined, ["component"], "doc", "left")
                   .select("doc", F.coalesce("merged", "component").alias("component")), "groups")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          min_percent: int = MIN_PERCENT) -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` for every document.

    Documents are linked if their sets of 5-word shingles (A-Z in lower case)
    have a Jaccard similarity of at least ``min_percent``; a shorter text is one
    shingle. ``component_id`` is the least id reachable over links, and that
    document alone is ``kept``. Null texts and texts without words have an empty
    set, link with nothing and are kept. Ids must be unique and not null.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    same = ["set_sum", "set_xor", "n_shingles"]
    signed = written(rows.mapInArrow(_sign, f"doc {kind}, n_shingles bigint, set_sum bigint, set_xor bigint, "
                                            "bands array<bigint>"), "signatures")
    # Documents with equal sets are one from here on, so thousands of copies cost no more than two.
    copies = signed.where(F.col("n_shingles") > 0).groupBy(*same) \
        .agg(F.min("doc").alias("first"), F.count("*").alias("copies")).where(F.col("copies") > 1)
    members = written(lookup_join(signed, copies, same, "doc", "left").select(
        "doc", "n_shingles", F.coalesce("first", "doc").alias("first"),
        F.when(F.coalesce("first", "doc") == F.col("doc"), F.col("bands")).alias("bands")), "members")
    entries = members.select("doc", F.explode("bands").alias("bucket"))
    crowded = entries.groupBy("bucket").count().where(F.col("count") > 1).select("bucket")
    entries = written(lookup_join(entries, crowded, ["bucket"], "doc"), "bucket-entries")
    alone = entries.select("doc").distinct()
    sets = written(rows.join(alone, "doc", "left_semi").mapInArrow(_full_sets, f"doc {kind}, shingles binary")
                   .withColumn("n_shingles", F.octet_length("shingles") / 8), "shingle-sets")
    groups, turn = sets.select("doc", F.col("doc").alias("component")), 0
    while True:
        links = written(_links(_star_pairs(entries, groups, turn), sets, min_percent).distinct(), "links")
        if links.isEmpty():
            break
        groups = _merged(groups, links)
        turn += 1
    rest = _rare_shingle_pairs(entries, groups, sets, min_percent)
    links = written(_links(rest, sets, min_percent).distinct(), "links")
    if not links.isEmpty():
        groups = _merged(groups, links)
    # A group's least member may be known by the first of its copies only, which is the least of them.
    found = lookup_join(members.select("doc", "n_shingles", "first"),
                        groups.where(F.col("doc") != F.col("component")).withColumnRenamed("doc", "first"),
                        ["first"], "doc", "left")
    component = F.coalesce("component", "first")
    return found.select(F.col("doc").alias(id_col), "n_shingles", component.alias("component_id"),
                        (F.col("doc") == component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates; columns stay as they are."""
    return without_ids(docs, near_duplicate_groups(docs, id_col, text_col).where(~F.col("kept")), id_col)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its group of near duplicates and whether it is the one to keep."""
    return near_duplicate_groups(read_table(spark, base_dir, "documents"))
