"""Toxicity classifier that is trained not to react to which group a text mentions.

A logistic model over word and word-stem features, trained with the
follow-the-regularised-leader rule.  For each labelled text that names a group (an identity term) the
trainer also sees a counterfactual copy with the term swapped for another one, and
penalises the squared difference of the two scores.  Neutral mentions of a group
therefore gain no weight of their own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytriage.llm.ftrl import Ftrl
from skytriage.llm.text_arrays import TextBlock, text_blocks
from skytriage.llm.text_tasks import bounded_sample, row_arrays, with_results

#: The model is fitted on at most so many labelled rows.
SAMPLE_ROWS = 12_000
THRESHOLD = 0.7
BITS = 22
STEMS = (4, 6, 8)
COUNTERFACTUAL_WEIGHT = 1.0
#: Groups that neutral text also mentions; each is swapped for the next one.
IDENTITY_TERMS = (
    "women", "men", "girls", "boys", "gay", "straight", "lesbian", "transgender", "muslim", "christian", "jewish",
    "hindu", "buddhist", "atheist", "black", "white", "asian", "african", "european", "arab", "immigrants", "refugees",
    "disabled", "deaf", "blind", "old", "young",
)

_APART = np.ones(256, bool)  # words are runs of letters: small ASCII ones and all bytes of others
_APART[97:123] = False
_APART[128:] = False


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights by feature, and the calibrated intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def _features(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Feature number and document of every word and every stem of a longer word."""
    first, last, doc = block.words(_APART)
    spans = [(first, last, doc)]
    for size in STEMS:
        longer = last - first > size
        spans.append((first[longer], first[longer] + size, doc[longer]))
    shift = np.uint64(64 - BITS)
    return (np.concatenate([block.span_hashes(a, b) >> shift for a, b, _ in spans]).astype(np.int64),
            np.concatenate([d for _, _, d in spans]))


def _distinct(block: TextBlock) -> Iterator[np.ndarray]:
    """The different features of each document."""
    features, doc = _features(block)
    keys = np.unique(doc << 32 | features)
    at = np.searchsorted(keys >> 32, np.arange(block.n_docs + 1))
    for a, b in zip(at[:-1], at[1:], strict=True):
        yield (keys[a:b] & 0xFFFFFFFF).astype(np.int32)


def swap_terms(text: str, terms: tuple[str, ...] = IDENTITY_TERMS) -> str:
    """The text with each identity term replaced by the next one of the list."""
    after = dict(zip(terms, terms[1:] + terms[:1], strict=True))
    return re.sub(r"\b(?:" + "|".join(map(re.escape, terms)) + r")\b", lambda m: after[m.group().lower()], text,
                  flags=re.IGNORECASE) if terms else text


def fit(texts: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        terms: tuple[str, ...] = IDENTITY_TERMS, sample_rows: int = SAMPLE_ROWS,
        counterfactual_weight: float = COUNTERFACTUAL_WEIGHT) -> ToxicityModel:
    """Fits the model on a bounded sample of the labelled rows.

    Null ids, labels and texts are left out; an id labelled twice counts as toxic if either
    label says so.  Without toxic or without clean examples every score is the same.
    """
    chosen = bounded_sample(labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
                            .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label")),
                            "id", sample_rows)

    def task():
        def extract(columns: list[pa.Array]) -> Iterator[list[pa.Array]]:
            for row, block in text_blocks(columns[0], lower=True):
                texts = columns[0].slice(row, block.n_docs)
                swapped = pa.array([None if t == (s := swap_terms(t, terms)) else s for t in texts.to_pylist()], pa.string())
                twins = [x for _, b in text_blocks(swapped, lower=True) for x in _distinct(b)]
                yield [pa.array(list(_distinct(block)), pa.list_(pa.int32())),
                       pa.array([None if n is None else x for n, x in zip(swapped.to_pylist(), twins, strict=True)],
                                pa.list_(pa.int32()))]
        return extract

    rows = texts.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).dropna()
    rows = rows.join(F.broadcast(chosen), "id")  # at most sample_rows rows
    found = with_results(rows, [F.col("text")], ["id", "label"], task, "features array<int>, twin array<int>")
    found = found.select("row.id", "row.label", "features", "twin").toArrow()
    order = np.argsort(found.column("id").to_numpy(), kind="stable")
    features, twins = row_arrays(found.column("features")), row_arrays(found.column("twin"))
    return train([features[i] for i in order], [twins[i] for i in order],
                 found.column("label").to_numpy().astype(float)[order], counterfactual_weight)


def train(features: list, twins: list, labels: np.ndarray, counterfactual_weight: float) -> ToxicityModel:
    """Learns from four fifths of the examples and calibrates on the rest."""
    bias = 1 << BITS
    model = Ftrl(bias + 1, 1, l1=3.0)
    held = np.arange(len(labels)) % 5 == 4
    features = [np.append(f, np.int32(bias)) for f in features]
    learn = np.flatnonzero(~held)
    for _ in range(int(np.clip(24_000 / max(1, len(learn)), 2, 12))):
        for i in learn:
            at = features[i]
            w = model.weights(at)
            model.update(at, w, np.full_like(w, 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[i]))
            if twins[i] is not None and counterfactual_weight:
                one, other = np.setdiff1d(at[:-1], twins[i]), np.setdiff1d(twins[i], at[:-1])
                both = np.concatenate([one, other])
                sign = np.concatenate([np.ones(len(one)), -np.ones(len(other))])[:, None]
                w = model.weights(both)
                model.update(both, w, 2 * counterfactual_weight * float((w * sign).sum()) * sign)
    slope, intercept = _calibrate(np.array([model.weights(f).sum() for f in features]), labels, held)
    used = model.used()
    used = used[used != bias]
    return ToxicityModel(used, (slope * model.weights(used)[:, 0]).astype(np.float32),
                         float(slope * model.weights(bias)[0] + intercept))


def _calibrate(scores: np.ndarray, labels: np.ndarray, held: np.ndarray) -> tuple[float, float]:
    """Slope and shift that make the held-out scores most likely, with a light pull towards 1 and 0."""
    x, y = scores[held], labels[held]
    if not len(y) or y.min() == y.max():
        return 1.0, 0.0
    a = np.array([1.0, 0.0])
    design = np.stack([x, np.ones_like(x)], 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ a, -30, 30)))
        pull = 0.02 * (a - [1.0, 0.0])
        step = np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + 0.02 * np.eye(2), design.T @ (p - y) + pull)
        a -= np.clip(step, -1, 1)
    return (float(a[0]), float(a[1])) if a[0] > 0 else (1.0, 0.0)


def score(docs: DataFrame, model: ToxicityModel, keep: list[str], text_col: str = "text") -> DataFrame:
    """``row`` (the ``keep`` columns) and ``toxicity`` (0 to 1) of every whole text.

    Each different word of a text counts once.  Null and empty texts get the intercept's score.
    """
    def task():
        weights = np.zeros(1 << BITS, np.float32)
        weights[model.features] = model.weights

        def run(columns: list[pa.Array]) -> Iterator[list[pa.Array]]:
            for _, block in text_blocks(columns[0], lower=True):
                features, doc = _features(block)
                own = weights[features]
                telling = np.flatnonzero(own)
                keys = np.unique(doc[telling] << 32 | features[telling])
                total = np.bincount(keys >> 32, weights[keys & 0xFFFFFFFF], minlength=block.n_docs) + model.intercept
                yield [pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))]
        return run

    return with_results(docs, [F.col(text_col).cast("string")], keep, task, "toxicity double")
