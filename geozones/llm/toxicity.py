"""Scores toxicity with a factorization machine over hashed terms.

The machine learns a weight for each term and for each pair of terms, through a
few factors a term. So a word can count more beside another, such as an insult
beside the mention of a group, which additive weights miss. Terms are words and
their first few bytes, so inflected forms of one stem are known together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geozones.llm import text_hashing as th
from geozones.llm.labelled import fold, training_sample
from geozones.llm.tables import filtered
from geozones.sources.tables import read_table

TERM_BITS = 18
FACTORS = 4
# Lengths in bytes of the word beginnings that count as terms.
STEMS = (4, 5)
# Most labelled documents that a machine is fitted on.
TRAINING_ROWS = 12_000
MIN_DOCUMENTS = 4
REJECT_SCORE = 0.7

_WORD_BYTES = th.byte_class(b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)))


@dataclass
class FactorizationMachine:
    bias: float
    weights: np.ndarray  # one a term
    factors: np.ndarray  # FACTORS a term

    def margin(self, terms: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """The log-odds of texts whose terms follow each other; each text has at least one."""
        own = self.factors[terms]
        sums = np.add.reduceat(own, begins)
        pairs = (sums**2 - np.add.reduceat(own**2, begins)).sum(axis=1) / 2
        return self.bias + np.add.reduceat(self.weights[terms], begins) + pairs


def _terms(column: pa.Array):
    """Yields the distinct term numbers of each text; term 0 is in every text."""
    shift = np.uint64(64 - TERM_BITS)
    for _, data, offsets in th.text_chunks(column, lower=True):
        starts, ends, at = th.split_words(data, offsets, _WORD_BYTES)
        kinds = [th.word_hashes(data, starts, ends)]
        kinds += [th.mix(th.word_hashes(data, starts, np.minimum(ends, starts + n)) + np.uint64(n)) for n in STEMS]
        numbers = np.stack([(k >> shift).astype(np.int32) for k in kinds], axis=1)
        for first, after in zip(at[:-1].tolist(), at[1:].tolist()):
            yield np.unique(np.append(numbers[first:after], np.int32(0)))


def _collectable(batches):
    for batch in batches:
        terms = [t.tobytes() for t in _terms(batch.column(0))]
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.binary()), batch.column(1)], ["terms", "label"])


def _telling_terms(terms: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Terms in at least ``MIN_DOCUMENTS`` texts whose share differs between the labels by two standard errors.

    The rest keep no weight and no factors: they would only add noise.
    """
    size, ones = 1 << TERM_BITS, labels.sum()
    toxic = np.bincount(np.concatenate([t for t, y in zip(terms, labels) if y == 1]), minlength=size)
    clean = np.bincount(np.concatenate([t for t, y in zip(terms, labels) if y == 0]), minlength=size)
    share = (toxic + clean) / len(labels)
    error = np.sqrt(share * (1 - share) * (1 / ones + 1 / (len(labels) - ones)))
    gap = np.abs(toxic / ones - clean / (len(labels) - ones))
    return (toxic + clean >= MIN_DOCUMENTS) & (gap > 2 * error)


def fit(sample: DataFrame, updates: int = 900, batch: int = 128, rate: float = 0.05, decay: float = 1e-4,
        seed: int = 7) -> FactorizationMachine:
    """Fits on ``(text, label)`` rows, whose number must be bounded, by AdaGrad on the logistic loss.

    A small sample is passed more often, so that ``updates`` batches are learned from in any case.
    Without rows of both labels, every text scores the share of ones (0 without rows).
    """
    rows = sample.select("text", "label").mapInArrow(_collectable, "terms binary, label double").toArrow()
    labels = rows["label"].to_numpy()
    terms = [np.frombuffer(x.as_buffer(), dtype=np.int32) for x in rows["terms"]]
    order = np.argsort([f"{len(t)}:{t.sum()}" for t in terms])  # rows arrive in any order; fits should repeat
    share = float(np.clip(labels.mean() if len(labels) else 0, 1e-6, 1 - 1e-6))
    random = np.random.default_rng(seed)
    size = 1 << TERM_BITS
    machine = FactorizationMachine(float(np.log(share / (1 - share))), np.zeros(size), np.zeros((size, FACTORS)))
    if len(np.unique(labels)) < 2:
        return machine
    telling = _telling_terms(terms, labels)
    telling[0] = True
    terms = [t[telling[t]] for t in terms]
    machine.factors[telling] = random.normal(0, 0.01, (int(telling.sum()), FACTORS))
    balance = (1 - share) / share  # both labels weigh the same in total
    seen_w, seen_v = np.full(size, 1e-2), np.full((size, FACTORS), 1e-2)
    for _ in range(-(-updates * batch // len(order))):
        random.shuffle(order)
        for first in range(0, len(order), batch):
            own = order[first:first + batch]
            lengths = np.array([len(terms[i]) for i in own])
            flat, begins = np.concatenate([terms[i] for i in own]), np.cumsum(lengths) - lengths
            error = 1 / (1 + np.exp(-np.clip(machine.margin(flat, begins), -30, 30))) - labels[own]
            error *= np.where(labels[own] == 1, balance, 1.0)
            each = np.repeat(error, lengths)
            active, place = np.unique(flat, return_inverse=True)
            factors = machine.factors[flat]
            sums = np.repeat(np.add.reduceat(factors, begins), lengths, axis=0)
            by_factor = each[:, None] * (sums - factors)
            grad_w = np.bincount(place, each) + decay * machine.weights[active]
            grad_v = np.stack([np.bincount(place, by_factor[:, f]) for f in range(FACTORS)], axis=1) \
                + decay * machine.factors[active]
            seen_w[active] += grad_w**2
            seen_v[active] += grad_v**2
            machine.weights[active] -= rate * grad_w / np.sqrt(seen_w[active])
            machine.factors[active] -= rate / 5 * grad_v / np.sqrt(seen_v[active])
            machine.bias -= rate * float(error.mean())
    return machine


def _scores(column: pa.Array, machine: FactorizationMachine) -> np.ndarray:
    terms = list(_terms(column))
    margins = np.zeros(len(terms))
    for first in range(0, len(terms), 512):
        own = terms[first:first + 512]
        begins = np.cumsum([0, *(len(t) for t in own[:-1])])
        margins[first:first + 512] = machine.margin(np.concatenate(own), begins)
    return 1 / (1 + np.exp(-np.clip(margins, -30, 30)))


def _score(batches, shared):
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_scores(batch.column(1), shared.value))],
                                         ["doc", "score"])


def _keep(batches, shared, place, reject_score):
    for batch in batches:
        yield batch.filter(pa.array(_scores(batch.column(place), shared.value) < reject_score))


def toxicity_scores(docs: DataFrame, machine: FactorizationMachine, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``(id, score)`` for every row, from 0 to 1. Null and empty texts score what no words tell."""
    shared = docs.sparkSession.sparkContext.broadcast(machine)
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(lambda batches: _score(batches, shared),
                           f"doc {rows.schema['doc'].dataType.simpleString()}, score double") \
        .withColumnRenamed("doc", id_col)


def learned(docs: DataFrame, labels: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text",
            label_col: str = "toxic", rows: int = TRAINING_ROWS) -> FactorizationMachine:
    """A machine fitted on at most ``rows`` of the labelled documents in ``learn_from``."""
    return fit(training_sample(docs, labels, id_col, text_col, label_col, learn_from, rows))


def drop_toxic(docs: DataFrame, machine: FactorizationMachine, text_col: str = "text",
               reject_score: float = REJECT_SCORE) -> DataFrame:
    """``docs`` without those that score ``reject_score`` or more, dropped as they are read; columns stay."""
    shared, place = docs.sparkSession.sparkContext.broadcast(machine), docs.columns.index(text_col)
    return filtered(docs, lambda batches: _keep(batches, shared, place, reject_score))


def documents_by_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity; a third of the ids is held out of learning to judge the scores by."""
    docs, held_out = read_table(spark, base_dir, "documents"), fold("doc_id", 3) == 1
    machine = learned(docs, read_table(spark, base_dir, "labels"), ~held_out)
    return toxicity_scores(docs, machine).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= REJECT_SCORE).cast("int").alias("predicted"))
