"""The ticket store: an immutable base snapshot plus appended Parquet batches.

Parquet tables take no UPDATE or DELETE, so the store is append-only: new tickets
are appended as files under ``<root>/appended``, and a refreshed state is written
as a whole new snapshot folder.  Appends go through Spark's file commit protocol,
so a failed batch leaves no visible files and the store stays readable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import TICKET_COLUMNS, TICKETS
from . import files


def conform(df: DataFrame) -> DataFrame:
    """Ticket columns in store order and types (absent ones null)."""
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in TICKETS.fields])


class TicketStore:
    def __init__(self, spark: SparkSession, base_path: str, root: str):
        self.spark, self.base_path, self.root = spark, base_path, root

    @property
    def appended_path(self) -> str:
        return os.path.join(self.root, "appended")

    def read(self) -> DataFrame:
        base = conform(self.spark.read.parquet(self.base_path))
        if files.has_data_files(self.spark, self.appended_path):
            base = base.unionByName(conform(self.spark.read.schema(TICKETS).parquet(self.appended_path)))
        return base.select(*TICKET_COLUMNS)

    def append_new(self, candidates: DataFrame) -> int:
        """Append candidates whose ticket_id is not stored yet; returns how many were added."""
        from ..operators.tickets import new_tickets
        candidates = candidates.persist()
        try:
            new = conform(new_tickets(self.read(), candidates)).persist()
            n = new.count()
            if n:
                new.write.mode("append").parquet(self.appended_path)
            new.unpersist()
            return n
        finally:
            candidates.unpersist()
