"""Column expressions shared by the operators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def materialize(df: DataFrame, cols: list[str]) -> DataFrame:
    """Evaluate the named columns exactly once.

    Catalyst pushes a filter on a computed column below the projection that
    computes it, copying the expression into the filter, so expensive text work
    would run twice.  Passing the columns through a one-row ``inline`` generator
    keeps later filters above this point; the generator itself is code-generated.
    """
    keep = [c for c in df.columns if c not in cols]
    return df.select(*keep, F.inline(F.array(F.struct(*[F.col(c) for c in cols])))).select(*df.columns)


def _sql_string(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array(values) -> "F.Column":
    """A literal array<string>, built in one expression (not one call per element)."""
    values = list(values)
    if not values:
        return F.array().cast("array<string>")
    return F.expr("array(" + ", ".join(_sql_string(v) for v in values) + ")")


def double_array(values) -> "F.Column":
    """A literal array<double>, built in one expression."""
    values = [float(v) for v in values]
    if not values:
        return F.array().cast("array<double>")
    return F.expr("array(" + ", ".join(repr(v) + "D" for v in values) + ")")
