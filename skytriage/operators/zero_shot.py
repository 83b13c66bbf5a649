"""Zero-shot department routing with a caller-supplied entailment scorer.

The scorer is any Python callable ``scorer(texts, hypotheses) -> array[n, k]`` of
entailment scores, for example an NLI model loaded once per Python worker.  It
runs on Arrow batches in a pandas UDF, so the model is applied to
thousands of clauses per call, never one row at a time.  A batch whose scoring
raises, or a clause whose scores are missing, falls back to keyword routing,
and the ``routing_engine`` column says which method decided.

No entailment model ships with the library; without a scorer every clause is
routed by keywords.
"""

from __future__ import annotations

from typing import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..rules import Lexicon
from . import triage

#: What the scorer is asked to confirm for each department, unless the caller words it differently.
HYPOTHESIS = "The passenger writes about something that {} should handle."
ZERO_SHOT_ENGINE = "zero_shot"

Scorer = Callable[[list, list], "np.ndarray"]


SCORES = T.StructType([T.StructField("department", T.StringType()), T.StructField("confidence", T.DoubleType()),
                       T.StructField("scores", T.ArrayType(T.DoubleType()))])


def _best_department(scorer: Scorer, labels: list[str], hypothesis: str):
    """A pandas UDF from clause text to its best department; null fields where there is no score."""
    hypotheses = [hypothesis.format(d) for d in labels]

    def best(texts: pd.Series) -> pd.DataFrame:
        try:
            scores = np.asarray(scorer(texts.fillna("").tolist(), hypotheses), dtype=float)
            if scores.shape != (len(texts), len(labels)):
                raise ValueError("scorer returned the wrong shape")
        except Exception:
            scores = np.full((len(texts), len(labels)), np.nan)
        rows = [(labels[r.argmax()], round(float(r.max()), 4), np.round(r, 4).tolist())
                if np.isfinite(r).all() else (None, None, None) for r in scores]
        return pd.DataFrame(rows, columns=SCORES.fieldNames())
    return F.pandas_udf(best, SCORES)


def _scored(clauses: DataFrame, scorer: Scorer, labels: list[str], hypothesis: str) -> DataFrame:
    """The clauses with department, confidence and engine replaced where the scorer gave scores."""
    d = clauses.withColumn("_zs", _best_department(scorer, labels, hypothesis)("clause"))
    ok = F.col("_zs.department").isNotNull()
    return d.withColumns({
        "department": F.when(ok, F.col("_zs.department")).otherwise(F.col("department")),
        "department_confidence": F.when(ok, F.col("_zs.confidence")).otherwise(F.col("department_confidence")),
        "department_scores": F.col("_zs.scores"),
        "routing_engine": F.when(ok, F.lit(ZERO_SHOT_ENGINE)).otherwise(F.col("routing_engine"))}).drop("_zs")


def decide_department(scorer: Scorer, lex: Lexicon, hypothesis: str = HYPOTHESIS) -> triage.Decider:
    """A triage decider: the scorer routes each clause, keywords route those it cannot score."""
    return lambda clauses: _scored(clauses, scorer, lex.department_names, hypothesis).select(*clauses.columns)


def route_zero_shot(clause_df: DataFrame, lex: Lexicon, scorer: Scorer | None = None,
                    hypothesis: str = HYPOTHESIS) -> DataFrame:
    """Department, confidence, all department scores and the deciding engine per clause."""
    routed = triage.route_department(clause_df, lex).withColumns({
        "department_scores": F.lit(None).cast("array<double>"), "routing_engine": F.lit(triage.ROUTING_ENGINE)})
    return routed if scorer is None else _scored(routed, scorer, lex.department_names, hypothesis)
