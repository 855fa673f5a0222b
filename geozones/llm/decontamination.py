"""Finds benchmark passages in training documents with suffix arrays.

The benchmark is read in blocks of bounded size. Each task holds a shard of the
documents, sorts the suffixes of its words and binary-searches every benchmark
suffix in that array. Neighbouring finds join into longest verbatim matches with
their places in both texts. Documents are never shuffled.

Only suffixes that begin with the first few words of some benchmark suffix enter
the array: no other suffix can match, so nothing is lost.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geozones.llm import text_hashing as th
from geozones.llm.tables import filtered
from geozones.sources.tables import read_table

WINDOW = 10
SEED = 5
# Bytes of benchmark text searched in one pass; a larger benchmark takes more passes.
BLOCK_BYTES = 2 << 20

#: Digits, a-z and everything beyond ASCII; texts are lower-cased first.
WORD_BYTES = th.byte_class(b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)))

MATCH = "struct<item_id:string,item_start:int,doc_start:int,length:int>"


@dataclass
class BenchmarkBlock:
    """The suffixes of some benchmark items, cut to the window, ready to be searched for."""

    ids: list[str | None]
    item: np.ndarray  # of each suffix
    start: np.ndarray
    length: np.ndarray
    low: np.ndarray  # least and greatest key that begins with the suffix
    high: np.ndarray
    seeds: dict[int, np.ndarray]  # by number of words: sorted hashes


def _keys(symbols: np.ndarray) -> np.ndarray:
    """Rows of word hashes as byte strings that sort in the same order."""
    return np.ascontiguousarray(symbols.astype(">u8")).view(f"S{8 * symbols.shape[1]}").ravel()


def _suffixes(words: np.ndarray, at: np.ndarray, ends: np.ndarray, window: int) -> np.ndarray:
    """The next ``window`` words from each place, zero beyond the end of its text."""
    index = at[:, None] + np.arange(window)
    return np.where(index < ends[:, None], words[np.minimum(index, len(words) - 1)], np.uint64(0))


def _block(ids: list, texts: list[str], window: int) -> BenchmarkBlock | None:
    found = []
    for first, data, offsets in th.text_chunks(pa.array(texts, pa.large_string()), lower=True):
        starts, ends, at = th.split_words(data, offsets, WORD_BYTES)
        words = th.word_hashes(data, starts, ends)
        for k in range(len(offsets) - 1):
            own = words[at[k]:at[k + 1]]
            if len(own):
                length = min(len(own), window)
                places = np.arange(len(own) - length + 1)
                found.append((np.full(len(places), first + k), places, np.full(len(places), length),
                              _suffixes(own, places, places + length, window)))
    if not found:
        return None
    item, start, length, symbols = (np.concatenate(x) for x in zip(*found))
    beyond = np.arange(window) >= length[:, None]
    seeds: dict[int, np.ndarray] = {}
    for size in np.unique(np.minimum(length, SEED)):
        own = symbols[np.minimum(length, SEED) == size, :size]
        seeds[int(size)] = np.unique(th.window_hashes(own.T, int(size))[0])
    return BenchmarkBlock(ids, item, start, length, _keys(symbols),
                          _keys(np.where(beyond, np.uint64(2**64 - 1), symbols)), seeds)


def benchmark_blocks(benchmark: DataFrame, id_col: str, text_col: str, window: int = WINDOW,
                     block_bytes: int = BLOCK_BYTES) -> Iterator[BenchmarkBlock]:
    """The benchmark in pieces of about ``block_bytes`` of text, one at a time on the driver."""
    ids, texts, size = [], [], 0
    rows = benchmark.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    for row in rows.where(F.col("text").isNotNull()).toLocalIterator():
        ids.append(row["id"])
        texts.append(row["text"])
        size += len(row["text"])
        if size >= block_bytes:
            if block := _block(ids, texts, window):
                yield block
            ids, texts, size = [], [], 0
    if texts and (block := _block(ids, texts, window)):
        yield block


def _shard_matches(words: np.ndarray, at: np.ndarray, block: BenchmarkBlock, window: int):
    """``(text, item, item_start, doc_start, length)`` arrays of the longest matches in one shard."""
    candidates = np.zeros(len(words), dtype=bool)
    for size, seeds in block.seeds.items():
        hashes = th.window_hashes(words, size)
        place = np.minimum(np.searchsorted(seeds, hashes), len(seeds) - 1)
        candidates[:len(hashes)] |= (seeds[place] == hashes) & th.whole_windows(at, size)
    suffixes = np.flatnonzero(candidates)
    if not len(suffixes):
        return None
    text = np.searchsorted(at, suffixes, "right") - 1
    keys = _keys(_suffixes(words, suffixes, at[text + 1], window))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    low, high = np.searchsorted(keys, block.low, "left"), np.searchsorted(keys, block.high, "right")
    counts = high - low
    if not counts.sum():
        return None
    query = np.repeat(np.arange(len(low)), counts)
    within = np.arange(len(query)) - np.repeat(np.cumsum(counts) - counts, counts)
    place = order[low[query] + within]
    text, doc_start = text[place], suffixes[place] - at[text[place]]
    item, item_start, length = block.item[query], block.start[query], block.length[query]
    # Finds one word apart in both texts belong to the same longer match.
    by = np.lexsort((doc_start, doc_start - item_start, item, text))
    text, item, item_start, doc_start, length = (x[by] for x in (text, item, item_start, doc_start, length))
    joined = np.zeros(len(by), dtype=bool)
    joined[1:] = (text[1:] == text[:-1]) & (item[1:] == item[:-1]) & (doc_start[1:] == doc_start[:-1] + 1) \
        & (item_start[1:] == item_start[:-1] + 1)
    first = np.flatnonzero(~joined)
    last = np.append(first[1:], len(by)) - 1
    return text[first], item[first], item_start[first], doc_start[first], \
        doc_start[last] + length[last] - doc_start[first]


def _search(batches, shared, window):
    block: BenchmarkBlock | None = shared.value
    for batch in batches:
        n_words, matches = np.zeros(batch.num_rows, dtype=np.int64), [[] for _ in range(batch.num_rows)]
        for first, data, offsets in th.text_chunks(batch.column(1), lower=True):
            starts, ends, at = th.split_words(data, offsets, WORD_BYTES)
            n_words[first:first + len(at) - 1] = np.diff(at)
            if block is None or not len(starts):
                continue
            found = _shard_matches(th.word_hashes(data, starts, ends), at, block, window)
            for text, item, item_start, doc_start, length in zip(*found) if found else ():
                matches[first + text].append({"item_id": block.ids[item], "item_start": int(item_start),
                                              "doc_start": int(doc_start), "length": int(length)})
        kind = pa.list_(pa.struct([("item_id", pa.string()), ("item_start", pa.int32()),
                                   ("doc_start", pa.int32()), ("length", pa.int32())]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words), pa.array(matches, kind)],
                                         ["doc", "n_words", "matches"])


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_id_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(id, n_words, matches)`` for every document: its longest verbatim matches with benchmark items.

    Words are runs of letters and digits after lower-casing A-Z. A match covers
    at least ``window`` words, or a whole item that has fewer. Places and
    lengths count words. Null texts and items have no words and match nothing;
    repeated items are found each on their own. An empty benchmark leaves every
    document without matches. Ids of documents are expected to be unique.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    schema = f"doc {rows.schema['doc'].dataType.simpleString()}, n_words bigint, matches array<{MATCH}>"

    def searched(block: BenchmarkBlock | None) -> DataFrame:
        shared = spark.sparkContext.broadcast(block)
        return rows.mapInArrow(lambda batches: _search(batches, shared, window), schema)

    parts = [searched(block) for block in benchmark_blocks(benchmark, item_id_col, item_text_col, window, block_bytes)]
    result = parts[0] if parts else searched(None)
    if len(parts) > 1:
        for part in parts[1:]:
            result = result.unionByName(part)
        result = result.groupBy("doc").agg(F.max("n_words").alias("n_words"),
                                           F.flatten(F.collect_list("matches")).alias("matches"))
    return result.withColumnRenamed("doc", id_col)


def covered_words(matches: Column) -> Column:
    """How many words of the document lie in at least one match."""
    ranges = F.array_sort(F.transform(matches, lambda m: F.struct(
        m["doc_start"].alias("start"), (m["doc_start"] + m["length"]).alias("end"))))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
    return F.aggregate(ranges, start, lambda acc, r: F.struct(
        (acc["n"] + F.greatest(F.lit(0), r["end"] - F.greatest(acc["end"], r["start"]))).alias("n"),
        F.greatest(acc["end"], r["end"]).alias("end")), lambda acc: acc["n"])


def _keep_clean(batches, shared, place, window):
    for batch in batches:
        found = next(_search([batch.select([place, place])], shared, window))
        yield batch.filter(pa.array([not m for m in found.column(2).to_pylist()], pa.bool_()))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                        item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` without those that hold a benchmark passage, dropped as they are read; columns stay."""
    place = docs.columns.index(text_col)
    for block in benchmark_blocks(benchmark, item_id_col, item_text_col, window):
        shared = docs.sparkSession.sparkContext.broadcast(block)
        docs = filtered(docs, functools.partial(_keep_clean, shared=shared, place=place, window=window))
    return docs


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its words inside benchmark passages and the items they come from."""
    found = benchmark_matches(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.filter(F.transform("matches", lambda m: m["item_id"]),
                                                   lambda i: i.isNotNull())))
    return found.select("doc_id", "n_words", covered_words(F.col("matches")).alias("n_hit"),
                        F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        (F.size("matches") > 0).alias("contaminated"), "matches")
