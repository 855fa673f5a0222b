"""Fingerprints under edits. All texts are made up for these tests."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from geozones.llm import edit_fingerprints as ef


def text(r, n):
    return "".join(r.choices("abcdefghijklmnop rstuvwxyz é中", k=n))


def walked_step_by_step(text):
    """The fingerprint by the definition, one character and step at a time."""
    symbols = [ord(c) % 255 for c in text] + [255] * 8
    kept, at, time = [0] * ef.SLOTS, 0, 0
    for moment, slots in ef._TIMES:
        if moment >= max(1, 2 * len(text)):
            break
        while time < moment:
            at += int(ef._COINS[time % len(ef._COINS), symbols[at]])
            time += 1
        for slot in slots:
            kept[slot] = at
    return [tuple(symbols[a:a + ef.GRAM]) for a in kept]


def test_walks_done_together_equal_single_ones():
    r = random.Random(2)
    texts = ["", "a", "中é"] + [text(r, int(10 ** r.uniform(0, 3.5))) for _ in range(150)]
    together = ef._fingerprints(pa.array(texts)).to_pylist()
    assert together == [ef._fingerprints(pa.array([t]))[0].as_py() for t in texts]
    for slot in range(0, ef.SLOTS, 9):  # a slot's letter follows from the characters that it stands for
        letters = {}
        for t, print_ in zip(texts, together):
            assert letters.setdefault(walked_step_by_step(t)[slot], print_[slot]) == print_[slot]


def test_edits_cost_likeness_in_proportion(spark):
    r = random.Random(3)
    rows = []
    for i in range(60):
        t = text(r, 3000)
        few = t
        for place in sorted(r.sample(range(3000), 5), reverse=True):  # insertions and deletions shift all that follows
            few = few[:place] + ("xyz" if place % 2 else "") + few[place + 1:]
        rows.append((i, t, few, t[:2000] + text(r, 1000), text(r, 3000), 1))
    df = spark.createDataFrame(rows, "id int, text string, few string, third string, other string, fingerprint int")
    prints = ef.with_fingerprints(df, {c: f"p_{c}" for c in ("text", "few", "third", "other")})
    assert set(prints.columns) == {"id", "fingerprint", "p_text", "p_few", "p_third", "p_other"}
    same = [F.avg(ef.likeness(F.col("p_text"), F.col(f"p_{c}"))) for c in ("text", "few", "third", "other")]
    found = [F.avg(ef.alike(F.col("p_text"), F.col(f"p_{c}")).cast("int")) for c in ("text", "third", "other")]
    itself, few, third, other, *found = prints.agg(*same, *found).first()
    assert itself == 1 and few > 0.8 and 0.6 < third < 0.75 and other < 0.02
    assert found[0] == 1 and found[1] > 0.95 and found[2] == 0


def test_odd_texts_have_fingerprints(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 300_000), (4, "x" * 300_000), (5, "\0")], "id int, text string")
    found = {r["id"]: r["print"] for r in ef.with_fingerprints(df, {"text": "print"}).collect()}
    assert found[1] == found[2] != found[3] == found[4] and all(len(p) == ef.SLOTS for p in found.values())
    assert ef.with_fingerprints(df.limit(0), {"text": "print"}).count() == 0
