"""Fingerprints of texts that stay alike under edits.

A walk reads each text with coins that all texts share: for every step and
character, a coin tells whether to move on or to read the character again. Two
texts that differ by few edits fall back into step soon after each one, so
their walks stand on the same characters at most times, and edit distance
becomes Hamming distance. A fingerprint keeps what stands at a fixed number of
times. These are drawn from the whole walk, however long it is, such that texts
of similar length share most of them.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geozones.llm import text_hashing as th

SLOTS = 128
#: The characters that a fingerprint is written in.
ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz-_"
# Each slot stands for so many characters from where the walk is.
GRAM = 4
# A band samples BAND_SLOTS of the slots. Fingerprints alike by two thirds share none of 40 bands once in 6,000 cases.
BANDS = 40
BAND_SLOTS = 4
MIN_LIKENESS = 0.5

# Coins repeat after so many steps.
_PERIOD = 4096
_END = 255
# Characters walked at once, and the number of walks from which doing them together pays.
_CHUNK_CHARS = 1 << 24
_FEW = 64


def _coins() -> np.ndarray:
    coins = th.mix(np.arange(_PERIOD * 32, dtype=np.uint64)).view(np.uint8).reshape(_PERIOD, 256) & 1
    coins[:, _END] = 0  # nothing follows the end of a text
    return coins


def _sample_times(longest: int = 1 << 40) -> list[tuple[int, np.ndarray]]:
    """``(time, slots)`` in order: a slot keeps the last of its times that lies within the walk.

    Each time within a walk is equally likely to be kept, whatever the walk's length.
    """
    times: dict[int, list[int]] = {0: list(range(SLOTS))}
    for slot in range(SLOTS):
        chance = np.random.default_rng(slot)
        time = int(1 / (1 - chance.random()))
        while time < longest:
            times.setdefault(time, []).append(slot)
            time = int((time + 1) / (1 - chance.random()))
    return [(time, np.array(slots)) for time, slots in sorted(times.items())]


_COINS = _coins()
_COIN_ROWS = [row.tobytes() for row in _COINS]
_TIMES = _sample_times()
_LETTERS = np.frombuffer(ALPHABET.encode(), dtype=np.uint8)
_SALTS = th.mix(np.arange(SLOTS, dtype=np.uint64))
_BAND_SAMPLES = [np.random.default_rng([band]).choice(SLOTS, BAND_SLOTS, replace=False).tolist() for band in range(BANDS)]


def _walk_on(text: bytes, at: int, time: int, steps: int, next_sample: int, kept: np.ndarray) -> None:
    """Walks one text from ``time`` to the end."""
    coins = itertools.islice(itertools.cycle(_COIN_ROWS), time % _PERIOD, None)
    for moment, slots in itertools.islice(_TIMES, next_sample, None):
        if moment >= steps:
            break
        for row in itertools.islice(coins, moment - time):
            at += row[text[at]]
        time = moment
        kept[slots] = at


def _walk(symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each text and slot, the place in ``symbols`` where the walk stands at the slot's time."""
    order = np.argsort(-lengths, kind="stable")
    steps = np.maximum(2 * lengths[order], 1)
    at, kept = starts[order], np.zeros((len(order), SLOTS), dtype=np.int64)
    time, walking = 0, len(order)
    for number, (moment, slots) in enumerate(_TIMES):
        while time < moment and walking > _FEW:
            until = min(moment, int(steps[walking - 1]))
            own = at[:walking]
            for step in range(time, until):
                own += _COINS[step % _PERIOD].take(symbols.take(own))
            time = until
            walking = int(np.searchsorted(-steps, -time))
        if time < moment:
            break
        kept[:walking, slots] = at[:walking, None]
    else:
        number += 1
    for i in range(walking):
        first, last = int(starts[order[i]]), int(starts[order[i]] + lengths[order[i]])
        _walk_on(symbols[first:last + 1].tobytes(), int(at[i]) - first, time, int(steps[i]), number, row := kept[i] - first)
        kept[i] = row + first
    result = np.empty_like(kept)
    result[order] = kept
    return result


def _fingerprints(column: pa.Array) -> pa.Array:
    """The fingerprint of each text; null counts as empty."""
    done: list[pa.Array] = []
    texts: list[np.ndarray] = []

    def finish() -> None:
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        symbols = np.full(int(lengths.sum()) + GRAM * len(texts), _END, dtype=np.uint8)
        starts = np.cumsum(lengths + GRAM) - lengths - GRAM
        for text, start in zip(texts, starts.tolist()):
            symbols[start:start + len(text)] = text
        places = _walk(symbols, starts, lengths)
        seen = np.zeros_like(places, dtype=np.uint64)
        for i in range(GRAM):
            seen = (seen << np.uint64(8)) | symbols.take(places + i)
        letters = _LETTERS.take((th.mix(seen ^ _SALTS) >> np.uint64(58)).astype(np.int64))
        ends = np.arange(len(texts) + 1, dtype=np.int32) * SLOTS
        done.append(pa.StringArray.from_buffers(len(texts), pa.py_buffer(ends), pa.py_buffer(letters.tobytes())))
        texts.clear()

    held = 0
    for text in column:
        points = np.frombuffer((text.as_py() or "").encode("utf-32-le"), dtype="<u4")
        if texts and held + len(points) > _CHUNK_CHARS:
            finish()
            held = 0
        texts.append((points % _END).astype(np.uint8))
        held += len(points)
    if texts:
        finish()
    return pa.concat_arrays(done) if done else pa.array([], pa.string())


def with_fingerprints(rows: DataFrame, texts: dict[str, str]) -> DataFrame:
    """``rows`` with each text column named in ``texts`` replaced by its fingerprint, under the name given there.

    Equal texts have equal fingerprints: 128 characters whatever the text's
    length. Null counts as empty, and empty texts have a fingerprint too. All
    other columns pass through, unless a new name is theirs.
    """
    kept = [f for f in rows.schema if f.name not in texts and f.name not in texts.values()]
    names = [f"c{i}" for i in range(len(kept) + len(texts))]  # the given ones may hold any character
    kinds = [f.dataType.simpleString() for f in kept] + ["string"] * len(texts)

    def replaced(batches):
        for batch in batches:
            found = [_fingerprints(batch.column(i)) for i in range(len(kept), len(names))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], *found], names)

    ordered = rows.select(*[F.col(f"`{f.name}`") for f in kept], *[F.col(f"`{c}`").cast("string") for c in texts])
    return ordered.toDF(*names).mapInArrow(replaced, ", ".join(map(" ".join, zip(names, kinds)))) \
        .toDF(*[f.name for f in kept], *texts.values())


def likeness(one: Column, two: Column) -> Column:
    """The share of equal slots of two fingerprints, less what unlike texts agree in by chance; from 0 to 1."""
    same = F.size(F.filter(F.zip_with(F.split(one, ""), F.split(two, ""), lambda a, b: (a == b) & (a != "")), lambda x: x))
    by_chance = 1 / len(ALPHABET)
    return F.greatest(F.lit(0.0), (same / SLOTS - by_chance) / (1 - by_chance))


def band_keys(fingerprint: Column) -> Column:
    """The bucket of each band; fingerprints that agree in a whole band share a bucket."""
    return F.array(*[F.xxhash64(F.lit(band), *[F.substring(fingerprint, slot + 1, 1) for slot in sample])
                     for band, sample in enumerate(_BAND_SAMPLES)])


def alike(one: Column, two: Column, min_likeness: float = MIN_LIKENESS) -> Column:
    """Whether two fingerprints share a bucket and then prove alike as wholes."""
    return F.arrays_overlap(band_keys(one), band_keys(two)) & (likeness(one, two) >= min_likeness)
