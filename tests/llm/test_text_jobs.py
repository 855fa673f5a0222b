"""Text operators against brute force on small tables with odd rows. All texts are made up for these tests."""

import collections
import hashlib
import os
import random
import re

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from geozones.llm import (decontamination, line_dedup, near_duplicates, packing, personal_data, quality_rules,
                          repeated_passages, secret_scan)

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(random_, n):
    return " ".join("".join(random_.choices("abcdefgh", k=4)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    r = random.Random(5)
    base, passage = sentence(r, 120), sentence(r, 60)
    changed = base.split()
    changed[50] = "Other"
    found = [base, base, " ".join(changed), base.upper(), None, "", " \n\t ", "one two", "one two", "x" * 50_000,
             sentence(r, 40) + " " + passage + "\n" + sentence(r, 40), passage + " " + sentence(r, 90),
             "again and " * 60, sentence(r, 5000), "É ü " * 30, passage]
    found += [f"All rights kept here.\n{sentence(r, 30)}" for _ in range(30)]
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, None, None if k == 3 else "site", len(t or "")) for k, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def near_duplicates_by_all_pairs(texts):
    """The shingle set and the group of each text."""
    sets = {}
    for k, t in texts.items():
        w = WORDS.findall((t or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[k] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    return sets, group


def test_near_duplicates_match_all_pairs(docs, texts):
    sets, group = near_duplicates_by_all_pairs(texts)
    found = by_id(near_duplicates.near_duplicate_groups(docs))
    assert {k: r["component_id"] for k, r in found.items()} == group
    assert {k: r["n_shingles"] for k, r in found.items()} == {k: len(s) for k, s in sets.items()}


def test_near_duplicates_are_found_among_texts_of_one_template(spark):
    template = " ".join(f"t{i}" for i in range(170))
    texts = {}
    for pair in range(700):
        for k, side in ((2 * pair, "a"), (2 * pair + 1, "b")):
            own = [f"p{pair}w{i}" for i in range(12)] + [f"p{pair}{side}{i}" for i in range(22)]
            texts[k] = " ".join([template, *own])
    # The texts of a pair are 0.80 similar and all others 0.71, so four texts stand for all.
    group = {k: k - k % 2 for k in texts}
    assert near_duplicates_by_all_pairs({k: texts[k] for k in range(4)})[1] == {k: group[k] for k in range(4)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = by_id(near_duplicates.near_duplicate_groups(docs))
    assert {k: r["component_id"] for k, r in found.items()} == group


@pytest.mark.parametrize("largest", [20_000, 1])  # with 1, every repeated prefix grows to the whole window
def test_repeated_passages_match_counted_windows(docs, texts, monkeypatch, largest):
    monkeypatch.setattr(repeated_passages, "SUBTREE_STRETCHES", largest)
    words = {k: WORDS.findall(t or "") for k, t in texts.items()}
    seen = collections.Counter(tuple(w[i:i + 35]) for w in words.values() for i in range(len(w) - 34))
    want = {}
    for k, w in words.items():
        gone = {i + j for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for j in range(35)}
        if gone:
            want[k] = " ".join(x for i, x in enumerate(w) if i not in gone)
    found = by_id(repeated_passages.cut_windows(repeated_passages.repeated_windows(docs)))
    assert {k: r["text"] for k, r in found.items()} == want


@pytest.mark.parametrize("block", [1 << 20, 1])  # with 1, each item takes a pass of its own
def test_benchmark_matches_are_longest_and_in_place(spark, docs, texts, block):
    items = [("long", texts[15]), ("short", "One, two!"), ("none", None), ("empty", ""), ("other", "never seen words")]
    found = by_id(decontamination.benchmark_matches(
        docs, spark.createDataFrame(items, "item_id string, text string"), block_bytes=block))
    matches = {k: {tuple(m) for m in r["matches"]} for k, r in found.items() if r["matches"]}
    assert matches == {7: {("short", 0, 0, 2)}, 8: {("short", 0, 0, 2)}, 10: {("long", 0, 40, 60)},
                       11: {("long", 0, 0, 60)}, 15: {("long", 0, 0, 60)}}
    clean = decontamination.remove_contaminated(docs, spark.createDataFrame(items, "item_id string, text string"))
    assert {r["doc_id"] for r in clean.collect()} == set(texts) - set(matches)
    assert clean.columns == docs.columns


def test_every_piece_is_packed_once_without_gaps(docs):
    rows = packing.pack(packing.token_pieces(docs, tokens=100, with_ids=True), tokens=100).collect()
    sequences = collections.defaultdict(list)
    for r in rows:
        assert len(r["ids"]) == r["length"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 100
    assert len({(r["doc_id"], r["piece"]) for r in rows}) == len(rows)
    assert len(sequences) <= 1.1 * sum(r["length"] for r in rows) / 100 + 1


def test_words_encoded_one_by_one_give_the_ids_of_the_whole_text(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    parts = ["a", "B", "é", "É", "e\u0301", "İ", "Σ", "'s", "it's,", "$$$", ".", "…", "€", "<|endoftext|>", "<|ENDOFTEXT|>",
             "|>", " ", "\n", "\u00a0", "\x1c", "1", "½", "_", "中", "\u0338", "=", "😀", "\u0958", "ﬁ"]
    r = random.Random(9)
    texts = ["".join(r.choices(parts, k=r.randint(1, 9))) for _ in range(5000)]
    pieces = packing.token_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), with_ids=True)
    for row in pieces.collect():
        assert row["ids"] == tokenizer.encode(texts[row["doc_id"]], add_special_tokens=False).ids + [packing.END_ID]


def test_plans_use_the_counts_exactly():
    r = random.Random(3)
    for _ in range(200):
        counts = {n: r.randrange(1, 40) for n in r.sample(range(1, 65), r.randrange(1, 20))}
        used = collections.Counter()
        for lengths, times in packing.plan_sequences(counts, 64):
            assert sum(lengths) <= 64 and times > 0
            for n in lengths:
                used[n] += times
        assert used == counts


def test_boilerplate_lines_go_and_pages_stay(docs, texts):
    found = by_id(line_dedup.drop_boilerplate_lines(docs))
    assert set(found) == set(texts)
    for k, text in texts.items():
        assert found[k]["text"] == (text.split("\n", 1)[1] if k >= 16 else text)
        assert found[k]["lines_dropped"] == (k >= 16)


def test_small_hosts_lose_their_boilerplate(spark):
    r = random.Random(7)
    menu, quote = sentence(r, 90), sentence(r, 90)
    first = [menu] * 3 + [quote] * 2 + [sentence(r, 90) for _ in range(3)]
    rows = [(i, f"{line}\n{sentence(r, 30)}", "small") for i, line in enumerate(first)]
    pages = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = by_id(line_dedup.drop_boilerplate_lines(pages))
    assert {k: x["lines_dropped"] for k, x in found.items()} == {k: int(k < 3) for k in range(8)}
    found = by_id(quality_rules.apply_quality_rules(pages))
    assert {k: x["kept"] for k, x in found.items()} == {k: k >= 3 for k in range(8)}


def test_quality_rules_count_repeats(docs):
    found = by_id(quality_rules.apply_quality_rules(docs))
    assert found[12]["n_repeat_words"] == 120 and found[12]["base_failed"]
    assert found[4]["n_words"] == 0 and not found[4]["kept"]
    assert found[13]["kept"] and found[20]["kept"]


def test_personal_data_needs_its_checks():
    text = ("Write to ann.b@mail.example.com or +44 20 7946 0958, pay 4111 1111 1111 1111, not 4111 1111 1111 1112. "
            "Account GB82 WEST 1234 5698 7654 32 at 10.0.0.255, not 10.0.0.256.")
    kinds = collections.Counter(s.kind for s in personal_data.find_spans(text))
    assert kinds == {"email": 1, "phone": 1, "card": 1, "iban": 1, "ip": 1}
    assert personal_data.find_spans("a" * 200_000 + "1" * 200_000) == []


def test_bank_accounts_end_where_their_country_says():
    def found(text):
        return [text[s.start:s.end] for s in personal_data.find_spans(text) if s.kind == "iban"]

    # Account numbers made up for such examples; their check digits are right.
    assert found("Pay BE68 5390 0754 7034 NOW or GB82WEST12345698765432.") == ["BE68 5390 0754 7034", "GB82WEST12345698765432"]
    assert found("Part model BE68 5390 0754 7034") == [] and found("Bank, part BE68 5390 0754 7034") != []
    assert found("BE68 5390 0754 7035, BE68 5390 0754 70341, ZZ68 5390 0754 7034") == []


def test_copied_secrets_are_examples(spark):
    rows = [(i, f"password = example{'' if i < 9 else i}", f"owner{i}") for i in range(10)] + [(10, None, None)]
    found = by_id(secret_scan.secret_spans(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert [s["live"] for s in found[3]["spans"]] == [False] and [s["live"] for s in found[9]["spans"]] == [True]
    assert found[10]["spans"] == []


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id string, text string")
    for result in (near_duplicates.near_duplicate_groups(none), repeated_passages.repeated_windows(none),
                   decontamination.benchmark_matches(none, items), packing.pack(packing.token_pieces(none)),
                   line_dedup.drop_boilerplate_lines(none), quality_rules.apply_quality_rules(none),
                   personal_data.personal_data_spans(none), secret_scan.secret_spans(none)):
        assert result.count() == 0


def test_pipeline_packs_what_the_stages_keep(spark, sf_small):
    packed = corpus_pipeline.run(spark, sf_small)
    kept = packed.select("doc_id").distinct().count()
    assert 0 < kept < spark.read.parquet(f"{sf_small}/documents.parquet").count()
