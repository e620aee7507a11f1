"""Removal of benchmark passages from training text.

Test items become one suffix automaton over their words. Documents stream
through it; wherever the longest match ending at a word covers a window of
items' words, the window's words are hits. Matching runs on whole texts and
nothing is shuffled: only the automaton travels. Items with too much text for
one automaton take one pass over the documents for each shard of them, and
only the hits of a pass are kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorbay.llm.automata import SuffixAutomaton
from vectorbay.llm.schemas import set_aside
from vectorbay.llm.secret_scan import content_address
from vectorbay.operators.common import sized_broadcast
from vectorbay.session import reliable_checkpoint_dir

# Letters, digits and all non-ASCII characters make up words; ASCII capitals count as small letters.
WORD_BYTES = bytes(c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
MAX_SHARD_BYTES = 8 << 20  # item text that goes into one automaton


def words(text: str | None) -> list[bytes]:
    """Normalised words of a text; none for a null text."""
    return (text or "").encode("utf-8", "replace").lower().translate(WORD_BYTES).split()


class ItemIndex:
    """Suffix automaton of test items that finds their windows in texts.

    A window is ``window`` consecutive words of an item; an item with fewer
    words, but at least one, is a window of its own.
    """

    def __init__(self, items: list[tuple[object, str | None]], window: int):
        self.window = window
        self.automaton = SuffixAutomaton()
        texts = [(item, w) for item, text in items if (w := words(text))]
        self.shortest = min((min(window, len(w)) for _, w in texts), default=window)
        for _, w in texts:
            self.automaton.add(w)
        self.items: dict[int, frozenset | set] = {}  # items with a window of this state
        self.short: dict[int, list] = {}  # (length, item) of short items that end here
        one = {item: frozenset([item]) for item, _ in texts}  # most states have one item and share its set
        for item, w in texts:
            for state, size in self.automaton.matches(w, window):
                if size == window:
                    self._join(state, one[item])
            if len(w) < window:
                self.short.setdefault(state, []).append((len(w), item))
        self.stretch = re.compile(b"\x01{%d,}" % self.shortest)

    def _join(self, state: int, own: frozenset) -> None:
        """Add the one item in ``own`` to those of a state. States share frozen sets only."""
        (item,) = own
        known = self.items.get(state)
        if known is None:
            self.items[state] = own
        elif item not in known:
            if isinstance(known, frozenset):
                known = self.items[state] = set(known)
            known.add(item)

    def find(self, text: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Hit word ranges (start, end), in order and disjoint, and the items found.

        Only stretches of words that all occur in items can hold a window,
        so the automaton runs over those alone.
        """
        spans: list[tuple[int, int]] = []
        found: set = set()
        link, n = self.automaton.link, self.window
        for stretch in self.stretch.finditer(bytes(map(self.automaton.number.__contains__, text))):
            start, end = stretch.span()
            for at, (state, size) in enumerate(self.automaton.matches(text[start:end], n), start + 1):
                covered = 0
                if size == n:
                    covered = n
                    found |= self.items[state]
                while self.short and state > 0:  # at most as many steps as a window has words
                    for length, item in self.short.get(state, ()):
                        if length <= size:
                            covered = max(covered, length)
                            found.add(item)
                    state = link[state]
                if covered:
                    first = at - covered
                    while spans and spans[-1][1] >= first:
                        first = min(first, spans.pop()[0])
                    spans.append((first, at))
        return spans, found


@lru_cache(maxsize=1)
def _index(items: tuple, window: int) -> ItemIndex:
    return ItemIndex(list(items), window)


def _shards(items: DataFrame, id_column: str, text_column: str) -> Iterator[tuple]:
    """Items in groups of at most MAX_SHARD_BYTES of text, one group at a time."""
    shard, size = [], 0
    for item, text in items.select(id_column, text_column).where(F.col(text_column).isNotNull()).toLocalIterator():
        if shard and size + len(text.encode()) > MAX_SHARD_BYTES:
            yield tuple(shard)
            shard, size = [], 0
        shard.append((item, text))
        size += len(text.encode())
    yield tuple(shard)


def find_contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """All columns of ``docs`` with ``n_words``, ``hits`` and ``hit_items``.

    ``hits`` lists the word ranges (start, end) covered by windows of
    items, in order, and ``hit_items`` the ids of the items found, sorted
    as strings. A null text has no words. Columns of these names are
    replaced; rows with a null or repeated id are scanned like others.
    Items are read in shards of bounded size, one automaton each, and only
    one shard is held at a time: the hits of all but the last are stored by
    the content of the text, and the last pass adds its own to them.
    """
    out = docs.drop("n_words", "hits", "hit_items")
    shards = _shards(items, "item_id", "text")
    shard, stored = next(shards), []
    for following in shards:
        stored.append(_store_hits(out.select("text"), shard, window))
        shard = following
    if not stored:
        return _scan(_without_hits(out), shard, window)
    known = reduce(DataFrame.union, stored).groupBy("_blob").agg(
        *[F.flatten(F.collect_list(c)).alias(c) for c in ("hits", "hit_items")])
    out = out.withColumn("n_words", F.lit(None).cast("bigint")).withColumn("_blob", content_address())
    return _scan(out.join(sized_broadcast(known), "_blob", "left").drop("_blob"), shard, window)


def _without_hits(docs: DataFrame) -> DataFrame:
    """``docs`` with empty columns for what a scan finds."""
    added = {"n_words": "bigint", "hits": "array<struct<start:bigint,end:bigint>>", "hit_items": "array<string>"}
    for name, kind in added.items():
        docs = docs.withColumn(name, F.lit(None).cast(kind))
    return docs


def _scan(docs: DataFrame, shard: tuple, window: int) -> DataFrame:
    """``docs`` with the hits of one shard of items added to its last three columns."""
    return docs.mapInArrow(_scanner(shard, window, docs.columns.index("text"), len(docs.columns)), docs.schema)


def _store_hits(texts: DataFrame, shard: tuple, window: int) -> DataFrame:
    """Hits of one shard of items in each different text that has any, stored in a checkpoint."""
    reliable_checkpoint_dir(texts.sparkSession)
    return (_scan(_without_hits(texts), shard, window).where(F.size("hits") > 0)
            .groupBy(content_address().alias("_blob"))
            .agg(F.first("hits").alias("hits"), F.first("hit_items").alias("hit_items")).checkpoint())


def _scanner(shard: tuple, window: int, text_at: int, width: int):
    """Adds the hits of one shard of items to the last three of ``width`` columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _index(shard, window)
        for b in batches:
            counts, hits, items = [], [], []
            for text, before, known in zip(b.column(text_at), b.column(width - 2), b.column(width - 1)):
                w = words(text.as_py())
                spans, found = index.find(w)
                if before.is_valid and len(before):
                    spans = _union(spans + [(s["start"], s["end"]) for s in before.as_py()])
                counts.append(len(w))
                hits.append([{"start": a, "end": z} for a, z in spans])
                items.append(sorted({*map(str, found), *(known.as_py() or ())}))
            new = [pa.array(v, b.schema.field(width - 3 + i).type) for i, v in enumerate((counts, hits, items))]
            yield pa.RecordBatch.from_arrays([*b.columns[:width - 3], *new], schema=b.schema)
    return run


def _union(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, z in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(z, out[-1][1]))
        else:
            out.append((a, z))
    return out


def remove_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the given word ranges; what stands between other words stays."""
    data = text.encode("utf-8", "replace")
    places = [m.span() for m in re.finditer(rb"[0-9A-Za-z\x80-\xff]+", data)]
    kept, at = [], 0
    for start, end in spans:
        kept.append(data[at:places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, data[at:]]).decode("utf-8", "replace")


def decontaminate(docs: DataFrame, items: DataFrame, window: int = 10, max_coverage: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages, in its own columns.

    Hit words are cut out of a text. A document of which more than
    ``max_coverage`` of the words are hits goes as a whole: what is left of
    it are scraps of a test. Clean documents stay as they are.
    """
    own = set_aside(docs)
    found = find_contamination(own, items, window)
    hit = F.coalesce(F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"]), F.lit(0))
    kept = found.where(hit <= F.col("n_words") * F.lit(max_coverage))
    at, columns = own.columns.index("text"), own.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [remove_words(t.as_py(), [(s["start"], s["end"]) for s in h.as_py()]) if len(h) else t.as_py()
                     for t, h in zip(b.column(at), b.column(len(columns)))]
            done = list(b.columns[:len(columns)])
            done[at] = pa.array(texts, b.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(done, names=columns)

    return kept.select(*columns, "hits").mapInArrow(cut, own.schema).toDF(*docs.columns)
