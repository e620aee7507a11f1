"""Groups the spelling variants of words: pairs that one inserted, deleted or replaced letter sets apart.

Every word is a path down a trie of prefixes and a path down a trie of
suffixes. A pair of nodes, one from each, with one letter left out between
them is shared by the words that differ in that letter only, and equals a
pair without a gap of the word that lacks it. Near words thus meet under two
integers, however long they are, and no two words are ever compared.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorbay.session import reliable_checkpoint_dir

HELD_WORDS = 1 << 18  # different words that a task counts before it passes them on

LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz" + bytes(range(0xC0, 0x100))
# Latin-1 letters as they are, A-Z as small letters, all else as blanks.
_WORD_BYTES = bytes(c if c in LETTERS else 0x20 for c in range(256)).lower()

GAP_OF_RUN = 0  # a letter left out that repeats the one before it
GAP = 1  # a letter left out that starts a run of equal letters
WHOLE = 2  # no letter left out


def words_of(text: str | None) -> list[bytes]:
    """Runs of the letters A-Z, a-z and U+00C0 to U+00FF in Latin-1, with A-Z as small letters."""
    return (text or "").encode("latin-1", "replace").translate(_WORD_BYTES).split()


def count_words(docs: DataFrame, min_length: int = 6) -> DataFrame:
    """``word`` and ``n``, its occurrences in the texts of ``docs``, for words of at least ``min_length`` letters."""

    def flush(counts: Counter) -> pa.RecordBatch:
        words = pa.array([w.decode("latin-1") for w in counts], pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for b in batches:
            for text in b.column(0):
                counts.update(w for w in words_of(text.as_py()) if len(w) >= min_length)
                if len(counts) > HELD_WORDS:
                    yield flush(counts)
                    counts = Counter()
        yield flush(counts)

    parts = docs.select("text").mapInArrow(run, "word string, n bigint")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def trie_nodes(word: str) -> list[int]:
    """Number of the trie node after each letter, the root's first.

    A number is a digest of the path to the node, so tasks agree on it without a shared trie.
    """
    nodes, digest = [0], xxhash.xxh64_intdigest
    for letter in word:
        nodes.append(digest(letter, nodes[-1]))
    return nodes


def node_pairs(words: DataFrame) -> DataFrame:
    """``prefix``, ``suffix``, ``gap``, ``id`` and ``n`` for every place in each word of (id, word, n).

    ``prefix`` and ``suffix`` number the trie nodes around a letter left out, or around no letter.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for word_id, word, n in zip(*[c.to_pylist() for c in b.columns]):
                down, up = trie_nodes(word), trie_nodes(word[::-1])[::-1]
                size = len(word)
                gaps = [GAP_OF_RUN if i and word[i] == word[i - 1] else GAP for i in range(size)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(down[:-1] + down, pa.uint64()).view(pa.int64()),
                    pa.array(up[1:] + up, pa.uint64()).view(pa.int64()),
                    pa.array(gaps + [WHOLE] * (size + 1), pa.int32()),
                    pa.array([word_id] * (2 * size + 1), pa.int64()),
                    pa.array([n] * (2 * size + 1), pa.int64())], ["prefix", "suffix", "gap", "id", "n"])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for b in run(batches):
            held.append(b)
            rows += b.num_rows
            if rows > 1 << 16:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, rows = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    return words.select("id", "word", "n").mapInArrow(joined, "prefix bigint, suffix bigint, gap int, id bigint, n bigint")


def near_words(words: DataFrame) -> DataFrame:
    """``id``, ``n_near`` and ``best`` for every word of (id, word, n) that has near words.

    ``best`` is (n, -id) of the near word with the largest n, ties to the
    smaller id. Words under one pair of nodes differ in one letter at one
    place, so there are at most as many as there are letters. Leaving out any
    letter of a run gives the same word; only the first one counts.
    """
    met = (node_pairs(words).groupBy("prefix", "suffix").agg(F.collect_list(F.struct("n", "id", "gap")).alias("met"))
           .where(F.size("met") > 1))

    def near(x):
        # a whole word meets the letters left out that start a run, but not those that repeat it
        others = F.filter("met", lambda y: (y["id"] != x["id"]) & (F.abs(x["gap"] - y["gap"]) < WHOLE - GAP_OF_RUN))
        return F.struct(x["id"].alias("id"), F.size(others).alias("n_near"), F.array_max(
            F.transform(others, lambda y: F.struct(y["n"].alias("n"), (-y["id"]).alias("minus_id")))).alias("best"))

    found = met.select(F.explode(F.transform("met", near)).alias("x")).select("x.*").where("n_near > 0")
    return found.groupBy("id").agg(F.sum("n_near").alias("n_near"), F.max("best").alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``id`` and ``root``, the end of the chain of forms, for every row of (id, form_id).

    Each pass doubles the stretch of the chain that a row knows.
    """
    reliable_checkpoint_dir(forms.sparkSession)
    now = forms.select("id", F.col("form_id").alias("root"), F.lit(True).alias("open")).checkpoint()
    while now.where("open").limit(1).count():
        ahead = now.select(F.col("id").alias("root"), F.col("root").alias("next"))
        now = now.join(ahead, "root", "left").select(
            "id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("open")).checkpoint()
    return now.select("id", "root")


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for the words in the texts of ``docs``.

    Words are those of :func:`words_of` with at least ``min_length`` letters
    and ``min_count`` occurrences. ``n_near`` counts the words that one
    inserted, deleted or replaced letter sets apart; ``form`` is the one of
    them that occurs most (ties: the smallest), if at least ``ratio`` times as
    often as the word, else null. ``root`` follows forms to the last one, the
    word itself if it has none. Null and empty texts hold no words, repeated
    rows count each time, other columns aren't read, and no texts give no rows.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or forms could run in circles")
    reliable_checkpoint_dir(docs.sparkSession)
    kept = count_words(docs, min_length).where(F.col("n") >= min_count)
    # ids follow the order of the words, so the smaller id is the smaller word
    words = (kept.repartitionByRange("word").sortWithinPartitions("word")
             .select(F.monotonically_increasing_id().alias("id"), "word", "n").checkpoint())
    near = near_words(words).select("id", "n_near", F.col("best.n").alias("form_n"),
                                    (-F.col("best.minus_id")).alias("form_id"))
    told = words.join(near, "id", "left").withColumn("formed", F.coalesce(
        F.col("form_n") >= ratio * F.col("n"), F.lit(False))).checkpoint()
    chains = last_forms(told.where("formed").select("id", "form_id"))
    name = words.select(F.col("id").alias("name_id"), F.col("word").alias("name"))
    forms = told.where("formed").select("id", "form_id").join(chains, "id")
    forms = (forms.join(name, F.col("form_id") == F.col("name_id")).select("id", "root", F.col("name").alias("form"))
             .join(name, F.col("root") == F.col("name_id")).select("id", "form", F.col("name").alias("root")))
    return told.join(forms, "id", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(F.col("formed"), F.col("form_n")).alias("form_n"))
