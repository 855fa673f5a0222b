"""Tokenises documents and packs them into training sequences with exact-complement hashing.

Only the number of pieces of each length matters for packing, and there are no
more lengths than a sequence has tokens. So the driver plans with a table of
counts whose size doesn't grow with the corpus, and Spark deals the pieces to
the planned places.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geozones.llm import text_hashing as th
from geozones.llm.tables import written
from geozones.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 0
TOKENIZER_FILE = "word_bpe_49k.json"
# Words whose ids a Python worker remembers, and the most bytes that such a word has; the memory is emptied when full.
REMEMBERED_WORDS = 250_000
REMEMBERED_BYTES = 100
# Pieces of one length are numbered in separate groups of about this many.
RANK_GROUP = 20_000

# Marks between a Latin letter or digit and white space. Word-level tokenizers part them from the word, so a word is
# remembered once for all its endings. Special tokens such as <|endoftext|> stay whole. İ is left out: its lower case
# ends in a combining dot, which is a mark too.
_END_MARKS = re.compile(r"[!-/:;=?@\[-`{}~](?<=[0-9A-Za-zÀ-ÖØ-öø-įı-ɏ].)[!-/:;=?@\[-`{}~]*(?!\S)")


@functools.lru_cache(maxsize=1)
def _tokenizer(definition: str):
    """The tokenizer and the words whose ids are known, both kept for all tasks of a Python worker."""
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition), {}


def _token_bytes(text: str | None, tokenizer, known: dict[bytes, bytes]) -> bytes:
    """Little-endian 32-bit ids. The tokenizer drops white space and case, so words can be encoded one by one."""
    text = _END_MARKS.sub(r" \g<0>", text or "").encode("utf-8")
    words = (text if b"<|" in text else text.lower()).split()
    new = set(words).difference(known)
    if len(known) + len(new) > REMEMBERED_WORDS:
        known.clear()
        new = set(words)
    model = tokenizer.model
    for word in new:
        if word.isalpha() and word.islower():  # a-z alone: nothing to normalise or split
            ids = [token.id for token in model.tokenize(word.decode("ascii"))]
        else:
            ids = tokenizer.encode(word.decode("utf-8"), add_special_tokens=False).ids
        known[word] = np.array(ids, dtype="<u4").tobytes()
    result = b"".join(map(known.__getitem__, words))
    for word in new:
        if len(word) > REMEMBERED_BYTES:
            del known[word]
    return result


def _pieces(batches, definition, tokens, end_id, with_ids):
    tokenizer, known = _tokenizer(definition.value)
    end = np.array([end_id], dtype="<u4").tobytes()
    for batch in th.parts(batches):
        rows: dict[str, list] = defaultdict(list)
        for k, text in enumerate(batch.column(1)):
            ids = _token_bytes(text.as_py(), tokenizer, known) + end
            for piece, start in enumerate(range(0, len(ids), 4 * tokens)):
                part = ids[start:start + 4 * tokens]
                rows["row"].append(k)
                rows["piece"].append(piece)
                rows["start"].append(start // 4)
                rows["length"].append(len(part) // 4)
                rows["crc"].append(zlib.crc32(part))
                if with_ids:
                    rows["ids"].append(part)
        columns = [batch.column(0).take(pa.array(rows["row"], pa.int64())), pa.array(rows["piece"], pa.int32()),
                   *(pa.array(rows[c], pa.int64()) for c in ("start", "length", "crc"))]
        names = ["doc", "piece", "start", "length", "ids_crc32"]
        if with_ids:
            ends = np.cumsum([0, *rows["length"]], dtype=np.int32)
            columns.append(pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(rows["ids"]), dtype="<i4")))
            names.append("ids")
        yield pa.RecordBatch.from_arrays(columns, names)


def token_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_file: str | None = None,
                 tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Each document's token ids and ``end_id``, cut only where they exceed ``tokens``.

    Gives ``(id, piece, start, length, ids_crc32)`` and, if asked for, ``ids``.
    Null and empty texts are one piece that holds ``end_id`` alone. The
    tokenizer must drop white space and case and keep runs of letters whole, as
    uncased word-level ones do. Its file is read on the driver; by default it is
    ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    schema = f"doc {rows.schema['doc'].dataType.simpleString()}, piece int, start bigint, length bigint, " \
             f"ids_crc32 bigint" + ", ids array<int>" * with_ids
    return rows.mapInArrow(lambda b: _pieces(b, definition, tokens, end_id, with_ids), schema) \
        .withColumnRenamed("doc", id_col)


def _complement(gap: int, left: np.ndarray) -> tuple[int, ...] | None:
    """One, two or three available lengths that add up to ``gap`` exactly, or None."""
    if left[gap]:
        return (gap,)

    def pair(total: int, available: np.ndarray) -> tuple[int, int] | None:
        small = np.arange(1, total // 2 + 1)
        fits = available[small] & available[total - small]
        if total % 2 == 0 and len(small) and left[total // 2] < 2:
            fits[-1] = False
        best = np.flatnonzero(fits)
        return (int(total - small[best[-1]]), int(small[best[-1]])) if len(best) else None

    available = left > 0
    if found := pair(gap, available):
        return found
    for third in np.flatnonzero(available[:max(0, gap - 1)])[::-1]:
        if found := pair(gap - int(third), available):
            lengths = (int(third), *found)
            if all(lengths.count(x) <= left[x] for x in lengths):
                return lengths
    return None


def plan_sequences(counts: dict[int, int], tokens: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """``(lengths, times)``: kinds of sequences that together use every piece once.

    From the longest piece down, gaps are filled exactly by one, two or three
    available pieces, as often as the counts allow. What finds no exact
    complement is packed best-fit, longest first.
    """
    left = np.zeros(tokens + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    plan: list[tuple[tuple[int, ...], int]] = []
    if left[tokens]:
        plan.append(((tokens,), int(left[tokens])))
        left[tokens] = 0
    rest: list[tuple[int, int]] = []
    for length in range(tokens - 1, 0, -1):
        while left[length]:
            left[length] -= 1
            others = _complement(tokens - length, left)
            left[length] += 1
            if others is None:
                rest.append((length, int(left[length])))
                left[length] = 0
                break
            lengths = (length, *others)
            times = min(int(left[x]) // lengths.count(x) for x in set(lengths))
            for x in lengths:
                left[x] -= times
            plan.append((lengths, times))
    open_bins: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length, n in rest:
        while n:
            gap = min((g for g in open_bins if g >= length), default=tokens)
            lengths, times = open_bins[gap].pop() if gap in open_bins else ((), n)
            if gap in open_bins and not open_bins[gap]:
                del open_bins[gap]
            each = min(gap // length, n)
            used = min(times, n // each)
            if times > used and lengths:
                open_bins[gap].append((lengths, times - used))
            open_bins[gap - each * length].append((lengths + (length,) * each, used))
            n -= used * each
    return plan + [x for bins in open_bins.values() for x in bins]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """By length: rows of (first rank, first sequence, offset); ranks run on to the next row."""
    places: dict[int, list] = defaultdict(list)
    ranks: dict[int, int] = defaultdict(int)
    sequence = 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            places[length].append((ranks[length], sequence, offset))
            ranks[length] += times
            offset += length
        sequence += times
    return {k: np.array(v, dtype=np.int64) for k, v in places.items()}


def pack(pieces: DataFrame, id_col: str = "doc_id", tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to the pieces of ``token_pieces``.

    No sequence exceeds ``tokens``, and its pieces lie side by side from 0.
    Pieces of equal length take their places in the order of a hash of their
    id, so results repeat. No pieces give no sequences.
    """
    spark = pieces.sparkSession
    pieces = written(pieces, "token-pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}  # one row a length
    shared = spark.sparkContext.broadcast(_places(plan_sequences(counts, tokens)))

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        lengths, ranks = length.to_numpy(), rank.to_numpy()
        sequence, offset = np.zeros(len(ranks), dtype=np.int64), np.zeros(len(ranks), dtype=np.int64)
        for n in np.unique(lengths):
            own, table = np.flatnonzero(lengths == n), shared.value[int(n)]
            row = table[np.searchsorted(table[:, 0], ranks[own], "right") - 1]
            sequence[own], offset[own] = row[:, 1] + ranks[own] - row[:, 0], row[:, 2]
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    groups = 1 + max(counts.values(), default=0) // RANK_GROUP
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64(id_col, "piece"), F.lit(groups)))
    before = grouped.groupBy("length", "_group").count().selectExpr(
        "length", "_group", "sum(count) OVER (PARTITION BY length ORDER BY _group) - count AS _before")
    ranked = grouped.selectExpr(
        "*", f"row_number() OVER (PARTITION BY length, _group ORDER BY `{id_col}`, piece) - 1 AS _within") \
        .join(before, ["length", "_group"])
    return ranked.select(*pieces.columns, place("length", F.expr("_before + _within")).alias("_place")) \
        .select(*pieces.columns, "_place.*")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as token pieces with their places in sequences of at most 2,048 tokens."""
    return pack(token_pieces(read_table(spark, base_dir, "documents")))
