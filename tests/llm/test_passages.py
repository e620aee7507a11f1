"""Repeated passages and benchmark passages against brute force over all windows."""

from __future__ import annotations

import hashlib
import random
import time

from vectorbay.llm import decontamination, substrings
from vectorbay.llm.automata import SuffixAutomaton


def test_matching_statistics_match_brute_force():
    rnd = random.Random(1)
    for _ in range(300):
        known = ["".join(rnd.choice("ab") for _ in range(rnd.randint(0, 9))) for _ in range(3)]
        text = "".join(rnd.choice("abc") for _ in range(15))
        automaton = SuffixAutomaton()
        for k in known:
            automaton.add(k)
        for end, (_, size) in enumerate(automaton.matches(text), 1):
            assert size == max(n for n in range(end + 1) if any(text[end - n:end] in k for k in known))
        limited = [(text[max(0, end - 3):end], state, size) for end, (state, size) in enumerate(automaton.matches(text, 3), 1)]
        assert [size for _, _, size in limited] == [min(3, size) for _, size in automaton.matches(text)]
        runs = {(run[-size:], state) for run, state, size in limited if size}
        assert len(runs) == len({run for run, _ in runs})  # equal runs end in one state


def test_time_grows_with_the_text_however_often_a_word_repeats():
    def seconds(n):
        start = time.process_time()
        substrings.first_holders([(b"a " * n, 1), (b"a " * n + b"b", 2)], 13)
        return time.process_time() - start

    assert seconds(200_000) < 40 * seconds(20_000)


def brute_repeats(rows, n):
    """(words, kept words) of every row, by comparing every window with all earlier documents."""
    first = {}
    for doc, text in rows:
        w = (text or "").encode().split()
        for i in range(len(w) - n + 1):
            if doc is not None:
                first[tuple(w[i:i + n])] = min(doc, first.get(tuple(w[i:i + n]), doc))
    out = []
    for doc, text in rows:
        w = (text or "").encode().split()
        gone = {j for i in range(len(w) - n + 1) if doc is not None and first[tuple(w[i:i + n])] < doc
                for j in range(i, i + n)}
        out.append((str(doc), len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()))
    return sorted(out)


def corpus(rnd, count, vocabulary):
    shared = [[rnd.choice(vocabulary) for _ in range(rnd.randint(3, 40))] for _ in range(8)]
    rows = []
    for i in range(count):
        words = []
        for _ in range(rnd.randint(0, 4)):
            words += rnd.choice(shared) if rnd.random() < 0.5 else [rnd.choice(vocabulary) for _ in range(9)]
        rows.append((i, rnd.choice([" ", "\n", "\t "]).join(words)))
    return rows


def check_repeats(spark, rows, window):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    got = substrings.drop_repeats(docs, window).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept_text) for r in got) == brute_repeats(rows, window)
    assert all(r.kept_sha256 == hashlib.sha256(r.kept_text.encode()).hexdigest() for r in got)


def test_repeated_passages_match_brute_force(spark):
    rnd = random.Random(2)
    rows = corpus(rnd, 150, [f"w{i}" for i in range(200)])
    rows += [rows[3], (-5, rows[40][1]), (900, None), (901, ""), (None, rows[3][1]), (902, "é b " * 3000)]
    check_repeats(spark, rows, 13)


def test_hot_anchors_are_split_without_loss(spark, monkeypatch):
    monkeypatch.setattr(substrings, "HOT_TEXTS", 5)
    monkeypatch.setattr(substrings, "SHARD_WORDS", 50)
    check_repeats(spark, corpus(random.Random(3), 120, ["a", "b", "c", "d"]), 6)


def test_no_rows_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert substrings.drop_repeats(docs).count() == 0
    assert decontamination.find_contamination(docs, items).count() == 0


def brute_hits(text, items, n):
    words, hit, found = decontamination.words(text), set(), set()
    for item, item_text in items:
        w = decontamination.words(item_text)
        size = min(n, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            for j in range(len(words) - size + 1):
                if words[j:j + size] == w[i:i + size]:
                    hit |= set(range(j, j + size))
                    found.add(item)
    return len(words), hit, found


def test_contamination_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_SHARD_BYTES", 60)  # several automata
    rnd = random.Random(4)
    items = [(i, " ".join(rnd.choice("abcd") for _ in range(rnd.randint(0, 9)))) for i in range(12)] + [(90, None)]
    rows = [(i, "".join(rnd.choice(["a", "B", "c", "D", "e", " ", ", "]) for _ in range(60))) for i in range(60)]
    rows += [(None, None), (7, ""), (7, "a B,c")]
    docs = spark.createDataFrame([(*r, "mine") for r in rows], "doc_id bigint, text string, hits string")
    got = decontamination.find_contamination(docs, spark.createDataFrame(items, "item_id bigint, text string"), 4)
    want = sorted((str(d), *map(str, (n, sorted(h), sorted(map(str, f)))))
                  for d, t in rows for n, h, f in [brute_hits(t, items, 4)])
    assert want == sorted((str(r.doc_id), str(r.n_words), str([i for s in r.hits for i in range(s.start, s.end)]),
                           str(r.hit_items)) for r in got.collect())


def test_plan_holds_one_shard_of_items(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_SHARD_BYTES", 20)
    items = spark.createDataFrame([(i, f"item {i} has words") for i in range(4)], "item_id bigint, text string")
    docs = spark.createDataFrame([(1, "item 0 has words, item 3 has words")], "doc_id bigint, text string")
    got = decontamination.find_contamination(docs, items)
    assert got._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert got.first().hit_items == ["0", "3"]


def test_passages_are_cut_and_clean_documents_stay(spark):
    passage = "which of these seven rivers runs through the old town of bern"
    clean = "nothing to see here, move on! é\n\n"
    rows = [(1, f"{clean}Which of these seven rivers runs -- through the old town of Bern? {clean * 3}"), (2, clean),
            (3, passage), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    items = spark.createDataFrame([(1, passage)], "item_id bigint, text string")
    got = {r.doc_id: r.text for r in decontamination.decontaminate(docs, items).collect()}
    assert got == {1: f"{clean}? {clean * 3}", 2: clean, 4: None, 5: ""}
