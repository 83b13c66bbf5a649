"""Quality classifier that compares how well a text compresses beside good and beside bad writing.

One zstandard dictionary is trained on labelled good texts and one on bad texts.  A text that
shares words and word endings with good writing becomes smaller with the first dictionary;
markup noise, lists and repeated words gain nothing from it.  The difference of the two sizes,
per byte of text, is turned into a probability by a logistic curve fitted on other labelled texts.
Short texts say little, so their difference is drawn towards the usual one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytriage.llm.text_arrays import text_blocks
from skytriage.llm.text_tasks import bounded_sample, with_results

#: The model is fitted on at most so many labelled rows, and learns at most PIECES pieces of each.
SAMPLE_ROWS = 12_000
PIECES, PIECE_BYTES = 4, 512
DICTIONARY_BYTES = 110_000
#: Texts are compressed in parts of this size: beyond it a text mostly repeats itself, and no dictionary matters.
PART_BYTES = 2048
LEVEL = 3
#: A text's difference is averaged with that of so many bytes of usual text.
USUAL_BYTES = 64
THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of bad and good writing, and the curve from size difference to probability.

    Without dictionaries every text gets the same score.
    """

    bad: bytes
    good: bytes
    slope: float = 0.0
    intercept: float = 0.0
    usual: float = 0.0

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        bare = zstandard.ZstdCompressionParameters.from_level(LEVEL, write_content_size=False, write_dict_id=False,
                                                              write_checksum=False)
        return [zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d), compression_params=bare)
                for d in (self.bad, self.good)]


def train_dictionary(pieces: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A dictionary for texts like ``pieces``; the pieces themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(pieces)[:size]


def _spread_pieces(text: np.ndarray) -> list[bytes]:
    """Up to ``PIECES`` pieces, evenly spaced from the text's start to its end."""
    n = min(PIECES, -(-len(text) // PIECE_BYTES))
    starts = np.linspace(0, max(0, len(text) - PIECE_BYTES), n).astype(int)
    return [text[a:a + PIECE_BYTES].tobytes() for a in starts]


def fit(texts: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
        sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fits the model on a bounded sample of the labelled rows.

    Half of the sample makes the dictionaries, the other half the curve.  Null ids, labels and
    texts are left out; an id labelled twice counts as good only if both labels say so, and of
    texts that share an id one is used.  Without good or without bad examples every score is the
    share of good ones (0.5 without any).
    """
    chosen = bounded_sample(labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
                            .groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).cast("int").alias("label")),
                            "id", sample_rows)

    def task():
        def extract(columns: list[pa.Array]) -> Iterator[list[pa.Array]]:
            for _, block in text_blocks(columns[0]):
                yield [pa.array([_spread_pieces(block.data[a:b]) for a, b in zip(block.starts[:-1], block.starts[1:], strict=True)],
                                pa.list_(pa.binary()))]
        return extract

    rows = texts.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).dropna()
    rows = rows.join(F.broadcast(chosen), "id")  # at most sample_rows rows
    teaching = F.crc32(F.concat(F.lit("half "), F.col("id").cast("string"))) % 2 == 0
    found = (with_results(rows.where(teaching), [F.col("text")], ["id", "label"], task, "pieces array<binary>")
             .groupBy("row.id").agg(F.min(F.struct("row.label", "pieces")).alias("one")).orderBy("id")
             .select("one.label", "one.pieces").toArrow().to_pydict())
    examples = {q: [p for q2, pieces in zip(found["label"], found["pieces"], strict=True) if q2 == q for p in pieces]
                for q in (0, 1)}
    known = sum(found["label"])
    if not examples[0] or not examples[1]:
        share = np.clip(known / len(found["label"]), 1e-6, 1 - 1e-6) if found["label"] else 0.5
        return QualityModel(b"", b"", 0.0, float(np.log(share / (1 - share))))
    model = QualityModel(train_dictionary(examples[0]), train_dictionary(examples[1]))
    judged = (saved_bytes(rows.where(~teaching), model, ["id", "label"])
              .groupBy("row.id").agg(F.min(F.struct("row.label", "saved", "bytes")).alias("one")).orderBy("id")
              .select("one.*").toArrow())
    label, saved, size = (judged.column(k).to_numpy() for k in ("label", "saved", "bytes"))
    usual = float(saved.sum() / max(1, size.sum()))
    return QualityModel(model.bad, model.good, *fit_curve((saved + USUAL_BYTES * usual) / (size + USUAL_BYTES), label), usual)


def fit_curve(differences: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the logistic curve under which the labels are likeliest.

    Both classes weigh the same, and a light pull towards a moderate slope keeps the curve
    finite where the classes are fully apart.
    """
    spread, shift = 0.02, 0.03  # usual size of the differences, for a well-scaled search
    x = np.stack([(differences - shift) / spread, np.ones(len(labels))], 1)
    weight = np.where(labels == 1, 0.5 / max(1, (labels == 1).sum()), 0.5 / max(1, (labels == 0).sum()))
    prior = np.array([1.0, 0.0])
    a = prior.copy()
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ a, -30, 30)))
        slope = x.T @ (weight * (p - labels)) + 0.002 * (a - prior)
        a -= np.clip(np.linalg.solve(x.T @ (x * (weight * p * (1 - p))[:, None]) + 0.002 * np.eye(2), slope), -1, 1)
    a[0] = max(a[0], 0.0)
    return float(a[0] / spread), float(a[1] - a[0] * shift / spread)


def saved_bytes(docs: DataFrame, model: QualityModel, keep: list[str], text_col: str = "text") -> DataFrame:
    """``row`` (the ``keep`` columns), ``saved`` (bytes by which the good dictionary makes the whole text
    smaller than the bad one does) and ``bytes`` (the text's size; 0 for null)."""
    def task():
        bad, good = model.compressors() if model.good else (None, None)

        def run(columns: list[pa.Array]) -> Iterator[list[pa.Array]]:
            for _, block in text_blocks(columns[0]):
                saved = np.zeros(block.n_docs, np.int64)
                if good:
                    for i, (a, b) in enumerate(zip(block.starts[:-1].tolist(), block.starts[1:].tolist(), strict=True)):
                        parts = [block.data[k:min(b, k + PART_BYTES)] for k in range(a, b, PART_BYTES)]
                        saved[i] = sum(len(bad.compress(p)) - len(good.compress(p)) for p in parts)
                yield [pa.array(saved), pa.array(np.diff(block.starts))]
        return run

    return with_results(docs, [F.col(text_col).cast("string")], keep, task, "saved long, bytes long")


def score(docs: DataFrame, model: QualityModel, keep: list[str], text_col: str = "text") -> DataFrame:
    """``row`` (the ``keep`` columns), ``saved``, ``bytes`` and ``quality`` (0 to 1) of every whole text.

    Null and empty texts get the score of a usual text.  Repeated rows are scored each by itself,
    and an empty table gives an empty result.
    """
    found = saved_bytes(docs, model, keep, text_col)
    difference = (F.col("saved") + USUAL_BYTES * model.usual) / (F.col("bytes") + USUAL_BYTES)
    return found.withColumn("quality", 1 / (1 + F.exp(-(difference * model.slope + model.intercept))))
