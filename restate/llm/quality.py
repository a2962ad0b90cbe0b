"""Text quality from compression: good text shrinks more with a dictionary of good text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restate.llm.tables import lean, pieces, utf8

LEVEL = 3
DICTIONARY_BYTES = 256 << 10
# Texts are compressed in parts of this size, so that the dictionary matters all the way through.
PART_BYTES = 1024
# A text's difference counts as if so many bytes of average text came with it.
PRIOR_BYTES = 32
# Text that is taken out of a batch at a time.
SLICE_BYTES = 1 << 22


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of bad and good text, and the line that turns a size difference into log odds."""

    dictionaries: tuple[bytes, bytes]
    average: float
    intercept: float
    slope: float

    def differences(self, texts: list[bytes]) -> np.ndarray:
        """How many bytes the good dictionary saves over the bad one, for each byte of text."""
        bad, good = (_compressor(d) for d in self.dictionaries)
        out = []
        for text in texts:
            saved = 0
            for at in range(0, len(text), PART_BYTES):
                part = text[at:at + PART_BYTES]
                saved += len(bad.compress(part)) - len(good.compress(part))
            out.append((saved + PRIOR_BYTES * self.average) / (len(text) + PRIOR_BYTES))
        return np.array(out, float)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.intercept + self.slope * self.differences(texts))))


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, level=LEVEL, write_content_size=False)


def fit_from_texts(texts: list[bytes], good: np.ndarray, bad_weight: float = 1.0, seed: int = 0) -> QualityModel:
    """Train both dictionaries on two thirds of the texts and calibrate on the rest.

    ``bad_weight`` is how many real texts a bad one stands for, relative to a good one.
    """
    order = np.random.default_rng(seed).permutation(len(texts))
    train, rest = order[: 2 * len(order) // 3], order[2 * len(order) // 3:]
    dictionaries = []
    for kind in (False, True):
        parts = [texts[i][at:at + PART_BYTES] for i in train if good[i] == kind
                 for at in range(0, len(texts[i]), PART_BYTES)]
        try:
            made = zstandard.train_dictionary(DICTIONARY_BYTES, parts).as_bytes()
        except zstandard.ZstdError:  # too few samples for training: use them as they are
            made = b"".join(parts)[-DICTIONARY_BYTES:] or b" " * 8
        dictionaries.append(made)
    raw = QualityModel(tuple(dictionaries), 0.0, 0.0, 0.0)
    held = [texts[i] for i in rest]
    if not held:
        return raw
    average = float(np.mean(raw.differences(held)))
    model = QualityModel(raw.dictionaries, average, 0.0, 0.0)
    x, y = model.differences(held), good[rest].astype(float)
    return QualityModel(raw.dictionaries, average, *_logistic(x, y, np.where(y > 0, 1.0, bad_weight)))


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1e-3) -> tuple[float, float]:
    """Weighted logistic regression on one feature by Newton steps, with a weak pull to zero."""
    scale = x.std() or 1.0
    design = np.column_stack([np.ones_like(x), x / scale])
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ beta))
        gradient = design.T @ (weight * (y - p)) - penalty * len(x) * beta
        curvature = (design * (weight * p * (1 - p))[:, None]).T @ design + penalty * len(x) * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        beta += step
        if np.abs(step).max() < 1e-9:
            break
    return float(beta[0]), float(beta[1] / scale)


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", per_class: int = 3000, max_bytes: int = 1 << 16) -> QualityModel:
    """Fit on a bounded sample: ``per_class`` labelled texts of each class, up to ``max_bytes`` long.

    The sample is picked by a hash of the id, so it is the same on every run. Rows with a null id,
    label or text are not learned from; without any labels all texts score 0.5.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
    counts = {r[0]: r[1] for r in known.groupBy(label_col).count().collect()}
    picked = None
    for kind in (0, 1):
        some = (known.where(F.col(label_col) == kind).select(F.col(id_col).alias("id"), F.lit(kind).alias("good"))
                .orderBy(F.xxhash64("id"), "id").limit(per_class))
        picked = some if picked is None else picked.union(some)
    rows = (docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text"))
            .where(F.octet_length("text").between(1, max_bytes))
            .join(F.broadcast(picked.distinct()), "id").select("id", "text", "good")
            .orderBy("id", "text").limit(2 * per_class).collect())
    good = np.array([r["good"] for r in rows], bool)
    share = {k: counts.get(k, 0) / max(1, int((good == k).sum())) for k in (0, 1)}
    return fit_from_texts([bytes(r["text"]) for r in rows], good, share[0] / share[1] if share[1] else 1.0)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, score`` for each row: how likely its whole text is good, from 0 to 1.

    Null and empty texts get the score of a text of average quality. Repeated rows keep their place,
    and other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", SLICE_BYTES):
            scores = model.scores(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores, pa.float64())], ["id", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(lean(run), f"id {kind}, score double").withColumnRenamed("id", id_col)


def keep_good(docs: DataFrame, model: QualityModel, text_col: str = "text", least: float = 0.3) -> DataFrame:
    """The rows of ``docs``, as they are, whose whole text scores ``least`` or more.

    Null and empty texts stay if a text of average quality would.
    """
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text_col, SLICE_BYTES):
            texts = [t or b"" for t in batch.column(at).cast(pa.binary()).to_pylist()]
            yield batch.filter(pa.array(model.scores(texts) >= least))

    return docs.mapInArrow(lean(run), docs.schema)
