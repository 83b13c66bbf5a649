"""A reproducible global shuffle into shards, computable in both directions.

Every row gets a global number (its rank by id).  A Feistel network permutes the
numbers 0 to n-1: it is a bijection on a power of four, and numbers that leave the range
are permuted again until they return (cycle walking).  Dealing the permuted numbers
round robin gives each row its shard and slot; ``row_at`` computes back which row lies
at a shard and slot, without a lookup table.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytriage.llm.text_arrays import mix
from skytriage.sources.tables import new_work_dir

ROUNDS = 6


def _keys(seed: int) -> np.ndarray:
    return mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))


def _walk(x: np.ndarray, n: int, seed: int, back: bool) -> np.ndarray:
    half = max(1, ((n - 1).bit_length() + 1) // 2)
    bits, mask = np.uint64(half), np.uint64((1 << half) - 1)
    out, todo = x.astype(np.uint64), np.arange(len(x))
    keys = _keys(seed)
    while len(todo):
        left, right = out[todo] >> bits, out[todo] & mask
        for key in keys[::-1] if back else keys:
            if back:
                left, right = right ^ (mix(left ^ key) & mask), left
            else:
                left, right = right, left ^ (mix(right ^ key) & mask)
        out[todo] = (left << bits) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def permute(rows: np.ndarray, n: int, seed: int) -> np.ndarray:
    """Shuffled place of each row number below ``n``."""
    return _walk(rows, n, seed, back=False)


def row_at(shard: np.ndarray, slot: np.ndarray, n: int, shards: int, seed: int) -> np.ndarray:
    """Row number that lies at a slot of a shard."""
    return _walk(np.asarray(slot) * shards + np.asarray(shard), n, seed, back=True)


def shard_rows(docs: DataFrame, shards: int = 8, seed: int = 17, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """``doc_id, size, text_crc32, row_number, shard, slot`` for every row.

    Shards differ by at most one row, and slots run from 0 without gaps.  ``size`` is the
    text's UTF-8 bytes plus one, a null text counting as empty.  Rows are numbered by id,
    then checksum and size; null ids come first; repeated rows keep a place each.

    The numbering sorts ids and checksums only, never texts.  The sorted rows are written
    to the shared folder, so that each row's number stays the same if a task is repeated.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    order = ["doc_id", "text_crc32", "size"]
    path = os.path.join(new_work_dir(spark, "row_numbers"), "sorted")
    (docs.select(F.col(id_col).cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                 F.crc32(text).alias("text_crc32"))
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .select("*", F.spark_partition_id().alias("part"),
             F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("place"))
     .write.parquet(path))
    rows = spark.read.parquet(path)
    # one row per range: the number of its first row
    counts = rows.groupBy("part").agg(F.count("*").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    n = rows.count()

    @F.pandas_udf("long")
    def shuffled(number: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy(), n, seed))

    return (rows.join(first, "part").withColumn("row_number", F.col("first") + F.col("place"))
            .withColumn("to", shuffled("row_number"))
            .select("doc_id", "size", "text_crc32", "row_number", (F.col("to") % shards).cast("int").alias("shard"),
                    F.expr(f"to div {shards}").alias("slot")))
