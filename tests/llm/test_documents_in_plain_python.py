"""Whole results of the text jobs against short plain-Python versions, over real tables with odd rows."""

import collections
import hashlib
import re

import pytest

from geozones.llm import decontamination, line_dedup, packing, personal_data, quality_rules, secret_scan

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}
BLANKS = " \t\n\x0b\x0c\r"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module", params=["sf_small", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def docs(spark, folder):
    return {r["doc_id"]: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def frequent_lines(docs):
    """By host: lines (in lower case, without outer blanks) on over a tenth of its texts, and on at least three."""
    texts = collections.defaultdict(set)
    for r in docs.values():
        if r["text"] is not None:
            texts[r["source"]].add(r["text"])
    found = {}
    for host, own in texts.items():
        counts = collections.Counter(x for t in own for x in {x.strip(BLANKS).lower() for x in t.split("\n")} if x)
        found[host] = {x for x, n in counts.items() if n > 0.1 * len(own) and n >= 3}
    return found


def test_boilerplate_lines(spark, folder, docs):
    frequent = frequent_lines(docs)
    found = by_id(line_dedup.documents_without_boilerplate(spark, folder))
    assert set(found) == set(docs)
    for k, r in docs.items():
        lines = (r["text"] or "").split("\n")
        left = [x for x in lines if x.strip(BLANKS).lower() not in frequent.get(r["source"], ())]
        assert found[k]["text"] == (None if r["text"] is None else "\n".join(left))
        assert found[k]["lines_dropped"] == len(lines) - len(left)


def test_quality_rules(spark, folder, docs):
    frequent = frequent_lines(docs)
    found = by_id(quality_rules.documents_by_quality_rules(spark, folder))
    assert set(found) == set(docs)
    for k, r in docs.items():
        text = r["text"] or ""
        words, lines = WORDS.findall(text), [x for x in text.split("\n") if WORDS.search(x)]
        windows = collections.Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {i + j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(8)}
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        shared = sum(len(WORDS.findall(x)) for x in lines if x.strip(BLANKS).lower() in frequent.get(r["source"], ()))
        kept = not failed and 100 * (len(words) - shared) >= 30 * len(words)
        assert tuple(found[k])[1:] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                       len(lines) - len(set(lines)), len(repeated), failed, kept, shared)


def listed(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def test_personal_data(spark, folder, docs):
    def digits(text):
        return [int(c) for c in text if c.isdigit()]

    def luhn(text):
        return sum(sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(digits(text)[::-1])) % 10 == 0

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(s)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    }
    found = by_id(personal_data.documents_with_personal_data(spark, folder))
    assert set(found) == set(docs)
    for k, r in docs.items():
        spans = {kind: [(kind, *m.span()) for m in re.finditer(pattern, r["text"] or "") if fits(m[0])]
                 for kind, (pattern, fits) in kinds.items()}
        base = listed(s for own in spans.values() for s in own)
        assert tuple(found[k])[1:6] == (*map(len, spans.values()), sha(base))
        assert set(filter(None, base.split(","))) <= set(found[k]["spans"].split(","))


def test_secrets(spark, folder, docs):
    assign = re.compile(r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII)
    found = by_id(secret_scan.documents_with_secrets(spark, folder))
    assert set(found) == set(docs)
    for k, r in docs.items():
        text = r["text"] or ""
        spans = [("assign", *m.span()) for m in assign.finditer(text) if len(m[1]) >= 6]
        spans += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        counts = collections.Counter(s[0] for s in spans)
        base = listed(sorted(spans, key=lambda s: (s[1], ["assign", "access", "hex"].index(s[0]))))
        assert tuple(found[k])[1:5] == (counts["assign"], counts["access"], counts["hex"], sha(base))
        assert set(filter(None, base.split(","))) <= set(found[k]["spans"].split(","))


def test_benchmark_passages(spark, folder, docs):
    def words_of(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    windows = collections.defaultdict(set)
    for item in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        words = words_of(item["text"])
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i:i + 10])].add(item["item_id"])
    lengths = {len(w) for w in windows}
    found = by_id(decontamination.contaminated_documents(spark, folder))
    assert set(found) == set(docs)
    for k, r in docs.items():
        words, hit, items = words_of(r["text"]), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if own := windows.get(tuple(words[i:i + n])):
                    hit.update(range(i, i + n))
                    items |= own
        items = sorted(str(i) for i in items if i is not None)
        assert tuple(found[k])[1:6] == (len(words), len(hit), len(items), sha(",".join(items)), bool(hit))


def test_packing_needs_no_more_sequences_than_tokens_demand(spark, folder, docs):
    rows = packing.packed_documents(spark, folder).collect()
    assert {r["doc_id"] for r in rows} == set(docs)
    ends = collections.defaultdict(int)
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 2048
    assert len(ends) <= -(-sum(ends.values()) // 2048) + 1
