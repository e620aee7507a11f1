"""Toxicity scores from a weighted lexicon matched by Aho-Corasick.

Text is folded first: lower case; look-alike letters of other alphabets,
full-width and mathematical letters, and digits or signs that stand for
letters, become plain letters; invisible characters go; punctuation and
symbols become spaces. Accents tell words apart in many languages, so text is
matched as it is and once more without them. Lexicon entries are
whole words or word beginnings, each with a weight (its log-odds in toxic
against clean training text). A match inside an exception phrase doesn't
count. The summed weight is divided by a length term and calibrated to a
probability.
"""

from __future__ import annotations

import math
import unicodedata
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import accumulate
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vectorbay.llm.training import fit_logistic, probability, training_texts

# Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t",
    "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "ԛ": "q", "ԝ": "w", "α": "a", "ε": "e",
    "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
}
# Digits and signs written in place of letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}
ASCII_FOLD = bytes.maketrans(
    bytes(range(128)),
    "".join(SUBSTITUTES.get(c, c if c.isalpha() else " ") for c in map(chr, range(128))).encode())
BEGINNINGS = (4, 5, 6, 8)  # lengths of the word beginnings considered as entries
LENGTH_OFFSET = 200  # words added to a text's length before the sum is divided by its root


class _Fold(dict):
    """What each non-ASCII character becomes, worked out when it is first met."""

    def __missing__(self, code: int) -> str:
        c, kind = chr(code), unicodedata.category(chr(code))
        plain = "".join(x for x in unicodedata.normalize("NFKD", c) if not unicodedata.combining(x)).lower()
        if code < 128:
            out = c
        elif kind == "Cf" or "\u0300" <= c <= "\u036f":  # invisible, or an accent of the letter before it
            out = ""
        elif unicodedata.decomposition(c).startswith("<") and plain.isascii() and plain.isalnum():
            out = plain
        else:
            out = LOOKALIKES.get(c, " " if kind[0] in "PSZ" else c)
        self[code] = out
        return out


class _Unaccented(dict):
    """The plain letter under the accents of each accented one; other characters stay."""

    def __missing__(self, code: int) -> str:
        base = unicodedata.normalize("NFD", chr(code))[0]
        base = LOOKALIKES.get(base, base)
        self[code] = base if base.isascii() else chr(code)
        return self[code]


OTHER_FOLD, UNACCENTED = _Fold(), _Unaccented()


def fold(text: str) -> str:
    """Folded text between two spaces, so that every word starts after one."""
    folded = text.lower()
    if not folded.isascii():
        folded = folded.translate(OTHER_FOLD)
    return f" {folded.encode('utf-8', 'replace').translate(ASCII_FOLD).decode()} "


@dataclass
class Lexicon:
    """Weighted entries, exception phrases and the calibration of the score.

    An entry ``" word "`` matches the whole word and ``" beg"`` every word
    that begins so, both on folded text.
    """

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    slope: float = 1.0
    intercept: float = 0.0


class Matcher:
    """One automaton over the entries and exception phrases of a lexicon."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon = lexicon
        self.automaton = ahocorasick.Automaton()
        for entry, weight in lexicon.weights.items():
            self.automaton.add_word(entry, (entry, weight))
        for phrase in lexicon.exceptions:
            self.automaton.add_word(fold(phrase), (fold(phrase), None))
        if len(self.automaton):
            self.automaton.make_automaton()

    def matches(self, folded: str) -> list[tuple[int, str, float]]:
        """(start, entry, weight) of every match that no exception phrase covers."""
        if not len(self.automaton):
            return []
        found, excused = [], []
        hits = self.automaton.iter(folded)
        if not folded.isascii() and (plain := folded.translate(UNACCENTED)) != folded:  # of the same length
            hits = sorted({*hits, *self.automaton.iter(plain)}, key=itemgetter(0))
        for end, (entry, weight) in hits:
            start = end + 1 - len(entry)
            if weight is None:
                excused.append((start, end + 1))
            else:
                found.append((start, entry, weight))
        if excused:
            excused.sort()
            reach = list(accumulate((b for _, b in excused), max))  # of the phrases up to each one
            before = [bisect_right(excused, start, key=itemgetter(0)) for start, _, _ in found]
            found = [m for m, n in zip(found, before) if not n or reach[n - 1] < m[0] + len(m[1])]
        return found

    def evidence(self, text: str) -> tuple[float, int]:
        """Summed weight by text length, and the number of matches.

        A word counts once, with its heaviest entry. The sum is damped by
        the square root of the length in words, so a long text needs more
        matches than a short one.
        """
        folded = fold(text)
        best: dict[int, float] = {}
        for start, _, weight in self.matches(folded):
            best[start] = max(weight, best.get(start, 0.0))
        if not best:
            return 0.0, 0
        words = folded.count(" ")
        return sum(best.values()) / math.sqrt(words + LENGTH_OFFSET), len(best)

    def score(self, text: str | None) -> tuple[float, int]:
        """Probability that the text is toxic, and its number of matches."""
        x, n = self.evidence(text or "")
        return probability(x, self.lexicon.slope, self.lexicon.intercept), n


def _entries(text: str) -> set[str]:
    words = {f" {w} " for w in fold(text).split()}
    return words.union(*({w[:n + 1] for w in words if len(w) > n + 1} for n in BEGINNINGS))


def learn_lexicon(texts: Iterable[str], labels: np.ndarray, max_entries: int = 500,
                  min_support: int = 5, min_odds: float = 20.0) -> Lexicon:
    """Learn entries, weights, exception phrases and calibration from labelled texts.

    An entry is kept when it occurs in at least ``min_support`` toxic texts,
    is ``min_odds`` times likelier there than in clean ones, and stands
    before ``min_support`` different words, so that copies of one text don't
    make its words toxic. An entry that only repeats a shorter kept one is
    left out. Two-word phrases
    around a match that occur in several clean texts and no toxic one
    become exceptions.
    """
    texts = list(texts)
    toxic = [t for t, y in zip(texts, labels) if y == 1]
    clean = [t for t, y in zip(texts, labels) if y != 1]
    hits = Counter(e for t in toxic for e in _entries(t))
    hits = {e: n for e, n in hits.items() if n >= min_support}
    misses = Counter(e for t in clean for e in _entries(t) & hits.keys())
    odds = {e: (n + 0.5) / (len(toxic) + 1) / ((misses[e] + 0.5) / (len(clean) + 1))
            for e, n in hits.items()}
    ranked = sorted((e for e in hits if odds[e] >= min_odds), key=lambda e: (-hits[e], len(e), e))
    followed: dict[str, set[str]] = {e: set() for e in ranked}
    probe = Matcher(Lexicon({e: 1.0 for e in ranked}))
    for t in toxic:
        folded = fold(t)
        for start, e, _ in probe.matches(folded):
            followed[e].add(folded[start:start + 80].partition(" ")[2].partition(" ")[2].partition(" ")[0])
    weights: dict[str, float] = {}
    for e in (e for e in ranked if len(followed[e]) >= min_support):
        shorter = (e[:n] for n in range(2, len(e)) if e[:n] in weights)
        if len(weights) < max_entries and not any(weights[s] >= math.log(odds[e]) - 1 for s in shorter):
            weights[e] = math.log(odds[e])
    lexicon = Lexicon(weights)
    lexicon.exceptions = _learn_exceptions(Matcher(lexicon), toxic, clean, min_support, max_entries)
    matcher = Matcher(lexicon)
    x = np.array([matcher.evidence(t)[0] for t in texts])
    lexicon.slope, lexicon.intercept = fit_logistic(x, np.asarray(labels, dtype=float))
    return lexicon


def _learn_exceptions(matcher: Matcher, toxic: list[str], clean: list[str], min_support: int,
                      limit: int) -> list[str]:
    def phrases(text: str) -> set[str]:
        folded, out = fold(text), set()
        for start, _, _ in matcher.matches(folded):
            before = folded[max(0, start - 100):start].split()
            after = folded[start:start + 200].split()
            if before:
                out.add(f"{before[-1]} {after[0]}")
            if len(after) > 1:
                out.add(f"{after[0]} {after[1]}")
        return out

    seen = Counter(p for t in clean for p in phrases(t))
    guilty = {p for t in toxic for p in phrases(t)}
    return [p for p, n in seen.most_common() if n >= min_support and p not in guilty][:limit]


def train_lexicon(docs: DataFrame, labels: DataFrame, max_rows: int = 8000) -> Lexicon:
    """Lexicon learned from at most ``max_rows`` labelled documents outside the held-out fifth."""
    return learn_lexicon(*training_texts(docs, labels, "toxic", max_rows))


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id``, ``score`` and ``n_matches`` of every row of ``docs``, over its whole text.

    A null text scores as an empty one. Rows with a null or repeated doc_id
    are scored like others; other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(lexicon)
        for b in batches:
            found = [matcher.score(t.as_py()) for t in b.column(1)]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array([s for s, _ in found], pa.float64()),
                 pa.array([n for _, n in found], pa.int64())], ["doc_id", "score", "n_matches"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double, n_matches bigint")
