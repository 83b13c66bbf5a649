"""Language identification by a sparse multinomial logistic model.

Features are TF-IDF weights of character n-grams (two and three UTF-8 bytes of letters).
Document frequencies cover all learning rows.  The model is trained with the
follow-the-regularised-leader rule under L1 and L2 penalties, and its probabilities are
calibrated by one temperature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytriage.llm.ftrl import Ftrl
from skytriage.llm.text_arrays import TextBlock, text_blocks
from skytriage.llm.text_tasks import bounded_sample, row_arrays, with_results

#: The weights are fitted on at most so many labelled rows; document frequencies on all.
SAMPLE_ROWS = 6_000
BITS = 15
UNKNOWN = "und"
_SCALE = 30.0  # keeps typical feature values near one

_LETTER = np.full(256, 32, np.uint32)  # all but letters reads as a space
_LETTER[97:123] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


@dataclass(frozen=True)
class LanguageModel:
    """``weights``: feature x language, with idf and temperature multiplied in."""

    languages: list[str]
    weights: np.ndarray
    intercept: np.ndarray


def _features(block: TextBlock) -> list[tuple[np.ndarray, np.ndarray]]:
    """For two- and three-byte n-grams: feature numbers by position, and each document's first position.

    N-grams of one document only; runs of other characters count as one space would.
    """
    letters = _LETTER[block.data]
    out = []
    for order in (2, 3):
        n = max(0, len(letters) - order + 1)
        keys = np.full(n, order, np.uint32)
        some = np.zeros(n, bool)
        for k in range(order):
            keys = keys * np.uint32(257) + letters[k: n + k]
            some |= letters[k: n + k] != 32
        features = (keys * np.uint32(2654435761)) >> np.uint32(32 - BITS)
        for end in block.starts[1:-1]:
            some[max(0, end - order + 1): end] = False
        at = np.concatenate([[0], np.cumsum(some)])[np.minimum(block.starts, n)]
        out.append((features[some], at))
    return out


def _counts(block: TextBlock) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Different features and their share among the n-grams, for each document."""
    parts = _features(block)
    for i in range(block.n_docs):
        own = np.concatenate([f[at[i]: at[i + 1]] for f, at in parts])
        features, n = np.unique(own, return_counts=True)
        yield features.astype(np.int32), (n / max(1, len(own))).astype(np.float32)


def document_frequencies(texts: DataFrame, text_col: str = "text") -> tuple[np.ndarray, int]:
    """In how many texts each feature occurs, and the number of texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(1 << BITS, np.int64), 0
        for batch in batches:
            for _, block in text_blocks(batch.column(0), lower=True):
                parts = _features(block)
                for i in range(block.n_docs):
                    seen = np.zeros(1 << BITS, bool)
                    for features, at in parts:
                        seen[features[at[i]: at[i + 1]]] = True
                    total += seen
                rows += block.n_docs
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"feature": np.append(found, -1), "n": np.append(total[found], rows)})

    parts = texts.select(F.col(text_col).cast("string").alias("text")).mapInArrow(count, "feature long, n long")
    table = parts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()  # at most 2**BITS + 1 rows
    feature, n = (table.column(k).to_numpy() for k in (0, 1))
    out = np.zeros(1 << BITS, np.int64)
    out[feature[feature >= 0]] = n[feature >= 0]
    return out, int(n[feature < 0].sum())


def fit(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learns from ``texts``; rows without text or language are left out."""
    rows = texts.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
                        F.col(lang_col).cast("string").alias("lang")).dropna()
    frequency, n = document_frequencies(rows)
    idf = np.log((1 + n) / (1 + frequency)) + 1
    chosen = bounded_sample(rows.select("id").distinct(), "id", sample_rows)

    def task():
        def extract(columns: list[pa.Array]) -> Iterator[list[pa.Array]]:
            for _, block in text_blocks(columns[0], lower=True):
                found = list(_counts(block))
                yield [pa.array([f for f, _ in found], pa.list_(pa.int32())), pa.array([x for _, x in found], pa.list_(pa.float32()))]
        return extract

    found = with_results(rows.join(F.broadcast(chosen), "id"),  # at most sample_rows ids
                         [F.col("text")], ["id", "lang"], task, "features array<int>, share array<float>")
    found = found.select("row.id", "row.lang", "features", "share").toArrow()
    order = np.argsort(found.column("id").to_numpy(), kind="stable")
    features, shares = row_arrays(found.column("features")), row_arrays(found.column("share"))
    labels = found.column("lang").to_pylist()
    return train([features[i] for i in order], [shares[i] for i in order], [labels[i] for i in order], idf)


def train(features: list, shares: list, labels: list[str], idf: np.ndarray) -> LanguageModel:
    """Trains on four fifths of the examples and sets the temperature on the rest."""
    languages = sorted(set(labels))
    bias = 1 << BITS
    model = Ftrl(bias + 1, max(1, len(languages)), alpha=0.5, l1=0.05, l2=0.1)
    target = np.array([languages.index(x) for x in labels], int)
    at = [np.append(f, np.int32(bias)) for f in features]
    x = [np.append(s * idf[f] * _SCALE, 1.0).astype(np.float32)[:, None] for s, f in zip(shares, features, strict=True)]
    held = np.arange(len(labels)) % 5 == 4
    learn = np.random.Generator(np.random.PCG64(3)).permutation(np.flatnonzero(~held))
    for _ in range(int(np.clip(10_000 / max(1, len(learn)), 1, 10))):
        for i in learn:
            w = model.weights(at[i])
            p = _softmax((w * x[i]).sum(0))
            p[target[i]] -= 1
            model.update(at[i], w, x[i] * p)
    weights = model.weights()
    held = np.flatnonzero(held)
    scores = np.array([(weights[at[i]] * x[i]).sum(0) for i in held]).reshape(len(held), weights.shape[1])
    doubt = 1 / (len(held) + 2)  # few held-out rows without an error do not prove certainty

    def loss(cool: float) -> float:
        right = np.clip(_softmax(scores * cool)[np.arange(len(held)), target[held]], 1e-12, 1 - 1e-12)
        return -float(((1 - doubt) * np.log(right) + doubt * np.log(1 - right)).sum())

    cool = min(np.geomspace(0.2, 5, 41), key=loss) if len(held) and len(languages) > 1 else 1.0  # one over the temperature
    return LanguageModel(languages, (weights[:-1] * idf[:, None] * _SCALE * cool).astype(np.float32), weights[-1] * cool)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def predict(docs: DataFrame, model: LanguageModel, keep: list[str], text_col: str = "text") -> DataFrame:
    """``row`` (the ``keep`` columns), ``lang_pred`` and its probability ``score`` for every whole text.

    Texts that are null or hold no letter are ``und`` with score 0, as is everything if
    the model has seen no language.
    """
    def task():
        def run(columns: list[pa.Array]) -> Iterator[list[pa.Array]]:
            at = 0
            for _, block in text_blocks(columns[0], lower=True):
                total = np.zeros((block.n_docs, len(model.languages)))
                size = np.zeros(block.n_docs)
                for features, start in _features(block):
                    for k in range(len(model.languages)):
                        sums = np.concatenate([[0], np.cumsum(model.weights[features, k], dtype=np.float64)])
                        total[:, k] += sums[start[1:]] - sums[start[:-1]]
                    size += np.diff(start)
                known = columns[1].slice(at, block.n_docs).to_numpy(zero_copy_only=False).astype(bool)
                at += block.n_docs
                if not model.languages:
                    yield [pa.array([UNKNOWN] * block.n_docs), pa.array(np.zeros(block.n_docs))]
                    continue
                p = _softmax(total / np.maximum(size, 1)[:, None] + model.intercept)
                best = p.argmax(1)
                yield [pa.array([model.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]),
                       pa.array(np.where(known, p.max(1), 0.0))]
        return run

    text = F.col(text_col).cast("string")
    return with_results(docs, [text, F.coalesce(text.rlike(r"\p{L}"), F.lit(False))], keep, task, "lang_pred string, score double")
