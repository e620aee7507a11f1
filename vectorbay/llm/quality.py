"""Quality scores from compression with dictionaries of good and bad text.

Two zstandard dictionaries are trained on labelled text, one on good and one
on bad documents. A text is compressed with each, in short blocks, so that a
long text profits from the dictionary as much as a short one. The difference
of the two compressed sizes, divided by their sum, is calibrated to a
probability. What is compressed is the style of a text: letters are folded to
their case and a word that repeats the one before it to a sign, because word
shapes, punctuation and repetition tell good text from bad in any language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from vectorbay.llm.schemas import extended
from vectorbay.llm.training import fit_logistic, probability, training_texts

BLOCK_BYTES = 256  # text compressed at a time
DICTIONARY_BYTES = 1 << 15  # zstandard picks the most useful segments of all training texts up to this size
TRAIN_SEGMENT = 64  # bytes of text that training takes or leaves together
LEVEL = 3
KEEP_FROM = 0.3  # score from which a document counts as good
REPEAT = "="  # stands for a word that repeats the one before it
STYLE = bytes(ord("A" if chr(c).isupper() else "0" if chr(c).isdigit() else "a" if chr(c).isalpha() else chr(c))
              if c < 128 else ord("a") for c in range(256))  # letters and digits to their kind


def style(text: str) -> bytes:
    """The text with letters and digits folded to their kind and repeated words to a sign."""
    lines = []
    for line in text.split("\n"):
        words = line.split(" ")
        lines.append(" ".join([REPEAT if a == b else a for a, b in zip(words, [None, *words])]))
    return "\n".join(lines).encode("utf-8", "replace").translate(STYLE)


@dataclass
class QualityModel:
    """Dictionary contents and the calibration of the size difference."""

    good: bytes
    bad: bytes
    slope: float = 1.0
    intercept: float = 0.0


class Scorer:
    """Compressors of a model, ready to score texts."""

    def __init__(self, model: QualityModel):
        def compressor(content: bytes) -> zstandard.ZstdCompressor:
            parameters = zstandard.ZstdCompressionParameters.from_level(
                LEVEL, dict_size=DICTIONARY_BYTES, source_size=BLOCK_BYTES, write_content_size=False,
                write_dict_id=False)
            if len(content) < 8:  # the shortest dictionary that zstandard takes
                return zstandard.ZstdCompressor(compression_params=parameters)
            d = zstandard.ZstdCompressionDict(content)  # trained, or raw content
            return zstandard.ZstdCompressor(dict_data=d, compression_params=parameters)

        self.model = model
        self.good, self.bad = compressor(model.good), compressor(model.bad)

    def difference(self, text: str) -> float:
        """Compressed size with the bad dictionary less that with the good one, by their sum."""
        data = style(text)
        good = bad = 0
        for i in range(0, len(data), BLOCK_BYTES):
            block = data[i:i + BLOCK_BYTES]
            good += len(self.good.compress(block))
            bad += len(self.bad.compress(block))
        return (bad - good) / (bad + good) if data else 0.0

    def score(self, text: str | None) -> float:
        """Probability that the text is good; an empty text has difference 0."""
        return probability(self.difference(text or ""), self.model.slope, self.model.intercept)


def _dictionary(texts: list[bytes]) -> bytes:
    """A dictionary trained on all blocks of all texts, each text once.

    Text that fits into the dictionary as a whole, or is too uniform to train on, is the dictionary itself.
    """
    texts = list(dict.fromkeys(texts))
    whole = b"\n".join(texts)
    if len(whole) > DICTIONARY_BYTES:
        blocks = [t[i:i + BLOCK_BYTES] for t in texts for i in range(0, len(t), BLOCK_BYTES)]
        try:
            return zstandard.train_dictionary(DICTIONARY_BYTES, blocks, k=TRAIN_SEGMENT, d=8).as_bytes()
        except zstandard.ZstdError:
            pass
    return whole[-DICTIONARY_BYTES:]


def learn_quality(texts: list[str], labels: np.ndarray) -> QualityModel:
    """Build the dictionaries from one half of the texts and calibrate on the other."""
    half = len(texts) // 2
    raw = [style(t) for t in texts]
    model = QualityModel(*(_dictionary([t for t, y in zip(raw[:half], labels) if y == c]) for c in (1, 0)))
    scorer = Scorer(model)
    x = np.array([scorer.difference(t) for t in texts[half:]])
    model.slope, model.intercept = fit_logistic(x, np.asarray(labels[half:], dtype=float))
    return model


def train_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 8000) -> QualityModel:
    """Model learned from at most ``max_rows`` labelled documents outside the held-out fifth."""
    return learn_quality(*training_texts(docs, labels, "quality", max_rows))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """All columns of ``docs`` and ``quality_score``, the probability that the whole text is good.

    A null text scores as an empty one. Every row is scored, whatever its
    other columns hold; a column named like the score is replaced.
    """
    docs = docs.drop("quality_score")
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for b in batches:
            scores = pa.array([scorer.score(t.as_py()) for t in b.column(at)], pa.float64())
            yield b.append_column("quality_score", scores)

    return docs.mapInArrow(run, extended(docs.schema, "quality_score double"))
