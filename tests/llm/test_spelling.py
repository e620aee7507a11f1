"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

from vectorbay.llm import spelling


def apart(a: str, b: str) -> bool:
    """True when one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_variants_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "HELD_WORDS", 50)
    rnd = random.Random(5)
    base = ["".join(rnd.choice("abcé") for _ in range(rnd.randrange(6, 10))) for _ in range(40)] + ["a" * 9, "a" * 8]
    counts = Counter()
    for word in base:
        counts[word] += rnd.choice([5, 30, 200])
        for _ in range(4):
            i = rnd.randrange(len(word))
            other = word[:i] + rnd.choice(["", "a", "b", word[i] + "c"]) + word[i + 1:]
            counts[other] += rnd.choice([4, 5, 6, 25, 40])
    counts["x" * 3000] = counts["x" * 3001] = 5
    tokens = [w for w, n in counts.items() for _ in range(n)]
    rnd.shuffle(tokens)
    texts = [(i, "1 ".join(tokens[i::50]).replace("a", rnd.choice("aA"))) for i in range(50)] + [(98, None), (99, "")]
    df = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id bigint, text string, word string")
    got = {r.word: r for r in spelling.spelling_variants(df).collect()}
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    form = {}
    for w, n in words.items():
        near = sorted((-m, v) for v, m in words.items() if apart(v, w))
        form[w] = near[0][1] if near and -near[0][0] >= 5 * n else None
        assert (got[w].n, got[w].n_near, got[w].form) == (n, len(near), form[w]), w
        assert got[w].form_n == (words[form[w]] if form[w] else None)
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        assert got[w].root == root
    assert set(got) == set(words) and len({form[r] for r in words if form[r]} & {w for w in words if form[w]}) > 0


def test_no_texts(spark):
    df = spark.createDataFrame([], "doc_id bigint, text string")
    assert spelling.spelling_variants(df).collect() == []
    assert [w.decode("latin-1") for w in spelling.words_of("ÜNï-CODE Ÿab")] == ["Ünï", "code", "ab"]
