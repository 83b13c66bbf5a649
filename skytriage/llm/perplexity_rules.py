"""Quality rules: length, repetition and perplexity under an n-gram model of the corpus.

The model is a modified Kneser-Ney model of runs of five bytes.  It has one entry for
every run that occurs, so it grows with the corpus.

1. Spark counts in how many documents each run occurs, so a text that repeats itself
   does not make its own words likely.
2. Spark works out the model order by order with joins.  A run is packed into one number,
   from which its context and its shorter ending follow, and either has at most 256 partners.
3. Each run is scored as a string of its own: its first byte without context, its last
   one after four.  Short contexts notice odd signs, long ones odd words.
4. The commonest runs are sent to the tasks as sorted arrays.  The rarer ones of a text are
   joined to the model's table; none of them can be frequent enough to burden one task.

A document is kept if it passes the base rules and its perplexity lies within the band of
its language.  The bands come from all documents that pass the base rules.  Text far more
predictable than its language's (lists, filler) or far less (symbols, encoded data) is rejected.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytriage.llm.text_arrays import TextBlock, mix, text_blocks, windows
from skytriage.llm.text_tasks import with_results
from skytriage.sources.tables import new_work_dir

ORDER = 5
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
#: Runs whose costs every task holds; all others are looked up by a join.
COMMON_RUNS = 1 << 20
#: Cost of a context that was only ever seen at the very start of texts.
START_COST = 15.0
#: Limits of a language's band below and above its median log-perplexity, in spreads.
LOWER_WIDTH, UPPER_WIDTH = 6.0, 2.0
#: The spread is a language's interquartile range, at least ``MIN_SPREAD``, and grows for short texts.
MIN_SPREAD, SHORT_TEXT_SPREAD = 0.01, 0.3
#: A language with this many documents lies halfway between its own band and that of all documents.
SHARED_DOCUMENTS = 10

_DOC_BITS = 64 - 8 * ORDER
_MERGE_AT = 4_000_000


def document_runs(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run, document and number of occurrences of each different run in each document, by run."""
    n = max(0, len(block.data) - ORDER + 1)
    keys = np.zeros(n, np.uint64)
    for k in range(ORDER):
        keys <<= np.uint64(8)
        keys |= block.data[k: n + k]
    keys <<= np.uint64(_DOC_BITS)
    keys |= np.repeat(np.arange(block.n_docs, dtype=np.uint64), np.diff(block.starts))[:n]
    inside = np.ones(n, bool)
    for end in block.starts[1:-1]:
        inside[max(0, end - ORDER + 1): end] = False
    keys = np.sort(keys[inside])
    first = _firsts(keys)
    times = np.diff(np.append(first, len(keys)))
    keys = keys[first]
    return keys >> np.uint64(_DOC_BITS), (keys & np.uint64((1 << _DOC_BITS) - 1)).astype(np.int64), times


def _firsts(values: np.ndarray) -> np.ndarray:
    """Where each different value of a sorted array begins."""
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return np.flatnonzero(new)


def count_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``key, n``: in how many documents each run occurs; tasks count their own part first."""
    schema = pa.schema([("key", pa.int64()), ("n", pa.int64())])

    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        keys, n = (np.concatenate([p[k] for p in parts]) for k in (0, 1))
        order = np.argsort(keys)
        first = _firsts(keys := keys[order])
        return keys[first], np.add.reduceat(n[order], first) if len(first) else n

    def rows(keys: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        for k in range(0, len(keys), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(keys[k:k + 100_000].astype(np.int64)), pa.array(n[k:k + 100_000])],
                                             schema=schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, waiting = [], 0
        for batch in batches:
            for _, block in text_blocks(batch.column(0)):
                keys = document_runs(block)[0]
                first = _firsts(keys)
                parts.append((keys[first], np.diff(np.append(first, len(keys)))))
                waiting += len(first)
                if waiting > _MERGE_AT:
                    parts, waiting = [merged(parts)], 0
                    if len(parts[0][0]) > _MERGE_AT:
                        yield from rows(*parts.pop())
        if parts:
            yield from rows(*merged(parts))

    found = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(count, "key long, n long")
    return found.groupBy("key").agg(F.sum("n").alias("n"))


def discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """What counts of one, two, and three or more give up to unseen runs, from how many runs have each count."""
    n = [n1, n2, n3, n4]
    y = n1 / (n1 + 2 * n2) if n1 else 0.5
    return [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1 * k), 0.9 * k) if n[k - 1] else 0.5 * k for k in (1, 2, 3)]


def run_costs(counts: DataFrame, work: str) -> DataFrame:
    """``key, n, p, cost``: the last byte's probability after the others, and the whole run's negative log-probability.

    ``counts`` has ``key, n`` for the longest runs.  Tables of every order are written to ``work``.
    """
    spark = counts.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(work, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    def ending(length: int) -> Column:
        return F.col("key").bitwiseAND(F.lit((1 << 8 * length) - 1))

    orders = {ORDER: stored(counts, f"counts{ORDER}")}
    for m in range(ORDER - 1, 0, -1):
        # a shorter run counts once for each different byte seen before it
        orders[m] = stored(orders[m + 1].groupBy(ending(m).alias("key")).agg(F.count("*").alias("n")), f"counts{m}")
    shorter = spark.range(1).select(F.col("id").alias("key"), F.lit(1 / 256).alias("p"), F.lit(0.0).alias("cost"))
    for m in range(1, ORDER + 1):
        off = discounts(*orders[m].agg(*[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]).first())
        rows = orders[m].select("key", "n", F.shiftright("key", 8).alias("context"), ending(m - 1).alias("ending"),
                                F.when(F.col("n") == 1, off[0]).when(F.col("n") == 2, off[1]).otherwise(off[2]).alias("off"))
        contexts = (rows.groupBy("context").agg(F.sum("n").alias("total"), F.sum("off").alias("left"))
                    .join(shorter.select(F.col("key").alias("context"), F.col("cost").alias("before")), "context", "left"))
        p = (F.col("n") - F.col("off") + F.col("left") * F.col("lower")) / F.col("total")
        shorter = stored(rows.join(contexts, "context")
                         .join(shorter.select(F.col("key").alias("ending"), F.col("p").alias("lower")), "ending")
                         .select("key", "n", p.alias("p"), (F.coalesce("before", F.lit(START_COST)) - F.log(p)).alias("cost")),
                         f"costs{m}")
    return shorter


def common_runs(model: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """The model's commonest runs, at most ``most``, and all others."""
    size = F.floor(16 * F.log2("n"))
    least, n = math.inf, 0
    for r in sorted(model.groupBy(size.alias("size")).count().collect(), reverse=True):
        n += r["count"]
        if n > most:
            break
        least = r["size"]
    return model.where(size >= F.lit(least)), model.where(size < F.lit(least))


def _per_doc(mask: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])[starts])


def _repeats(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Order of the values by (document, hash), and which of them equal the value before."""
    order = np.argsort(hashes := mix(hashes ^ mix(docs.astype(np.uint64))), kind="stable")
    same = np.zeros(len(hashes), bool)
    same[1:] = hashes[order[1:]] == hashes[order[:-1]]
    return order, same


def text_measures(block: TextBlock) -> dict[str, np.ndarray]:
    """Word, symbol, line and repetition counts of each document."""
    data, starts, n = block.data, block.starts, block.n_docs
    first, last, doc = block.words()
    space = (data == 32) | ((data >= 9) & (data <= 13))
    hashes = block.span_hashes(first, last)
    keys, at = windows(hashes, doc, REPEAT_WINDOW)
    order, same = _repeats(keys, doc[at])
    twice = same.copy()
    twice[:-1] |= same[1:]
    at = at[order[twice]]
    cover = np.cumsum(np.bincount(at, minlength=len(first) + 1)[: len(first)]
                      - np.bincount(at + REPEAT_WINDOW, minlength=len(first) + 1)[: len(first)]) > 0
    # lines end at a line break or at the document's end
    ends = np.union1d(np.flatnonzero(data == 10), starts[1:])
    begins = np.concatenate([[0], ends[:-1] + (data[np.minimum(ends[:-1], len(data) - 1)] == 10 if len(data) else 0)])
    words = np.concatenate([[0], np.cumsum(~space)])
    full = (ends > begins) & (words[ends] > words[np.minimum(begins, ends)])
    begins, ends = begins[full], ends[full]
    line_doc = np.searchsorted(starts, begins, side="right") - 1
    order, same = _repeats(block.span_hashes(begins, ends), line_doc)
    return {
        "n_words": np.bincount(doc, minlength=n),
        "word_chars": _per_doc(~space & ((data & 0xC0) != 0x80), starts),
        "n_symbols": _per_doc(np.isin(data, np.frombuffer(b"#*$%&|<>", np.uint8)), starts),
        "n_dup_lines": np.bincount(line_doc[order[same]], minlength=n),
        "n_repeat_words": np.bincount(doc[cover], minlength=n),
    }


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _measured(docs: DataFrame, common: DataFrame, keep: list[str], text_col: str, lang_col: str) -> DataFrame:
    """The measures of every text, the cost of its common runs, and its rarer runs."""
    table = common.select("key", "cost").toArrow()
    keys, costs = (table.column(k).to_numpy() for k in (0, 1))
    order = np.argsort(keys)
    arrays = keys[order].astype(np.uint64).tobytes(), costs[order].tobytes()

    def task():
        known, cost_of = np.frombuffer(arrays[0], np.uint64), np.append(np.frombuffer(arrays[1], np.float64), 0.0)

        def run(columns: list[pa.Array]) -> Iterator[list[pa.Array]]:
            for row, block in text_blocks(columns[0]):
                found = text_measures(block)
                n = found["n_words"]
                failed = (n < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * n)
                keys, doc, times = document_runs(block)
                first = _firsts(keys)
                at = np.searchsorted(known, keys[first])
                at[at == len(known)] = -1
                at[np.append(known, np.uint64(1 << 63))[at] != keys[first]] = -1
                at = np.repeat(at, np.diff(np.append(first, len(keys))))
                rare = np.flatnonzero(at == -1)
                rare = rare[np.argsort(doc[rare], kind="stable")]
                ends = np.searchsorted(doc[rare], np.arange(block.n_docs + 1)).astype(np.int32)
                runs = pa.StructArray.from_arrays([pa.array(keys[rare].astype(np.int64)), pa.array(times[rare])], ["key", "times"])
                yield [columns[1].slice(row, block.n_docs), *(pa.array(found[m], pa.int64()) for m in MEASURES), pa.array(failed),
                       pa.array(np.bincount(doc, times, block.n_docs).astype(np.int64)),
                       pa.array(np.bincount(doc, times * cost_of[at], block.n_docs).astype(float)),
                       pa.ListArray.from_arrays(ends, runs)]
        return run

    return with_results(docs, [F.col(text_col).cast("string"), F.col(lang_col).cast("string")], keep, task,
                        "lang string, " + ", ".join(f"{m} long" for m in MEASURES)
                        + ", base_failed boolean, n_runs long, cost double, rare array<struct<key: long, times: long>>")


def _with_verdict(found: DataFrame, work: str) -> DataFrame:
    """Adds ``kept``: base rules passed, and ``surprise`` within the band of the document's language."""
    quarters = F.percentile_approx("surprise", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 10_000).alias("q")
    # copies of one text count once
    passed = found.where("not base_failed").select("lang", "surprise", "n_runs").distinct()
    every = passed.agg(quarters).first().q or [0.0, 0.0, 0.0]
    path = os.path.join(work, "bands")
    passed.where("lang is not null").groupBy("lang").agg(quarters, F.count("*").alias("n")).write.parquet(path)
    own = F.coalesce(F.col("n") / (F.col("n") + SHARED_DOCUMENTS), F.lit(0.0))

    def shared(value: Column, common: float) -> Column:
        return own * F.coalesce(value, F.lit(0.0)) + (1 - own) * common

    middle = shared(F.col("q")[1], every[1])
    spread = F.greatest(shared(F.col("q")[2] - F.col("q")[0], every[2] - every[0]), F.lit(MIN_SPREAD))
    spread = F.hypot(spread, SHORT_TEXT_SPREAD / F.sqrt(F.greatest("n_runs", F.lit(1))))
    fits = F.col("surprise").between(middle - LOWER_WIDTH * spread, middle + UPPER_WIDTH * spread)
    return (found.join(found.sparkSession.read.parquet(path), "lang", "left")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(fits, F.lit(False))))


def judge(docs: DataFrame, keep: list[str], text_col: str = "text", lang_col: str = "lang",
          common: int = COMMON_RUNS) -> DataFrame:
    """``row`` (the ``keep`` columns), the measures, ``surprise`` (mean log-perplexity of a byte), ``base_failed``, ``kept``.

    A null text counts as empty and fails the base rules, as all texts under 20 words do.
    Documents without a language are held against the band of all documents, and those of a
    rare language mostly so.  Repeated rows are judged alike; an empty table gives an empty
    result.  ``common`` only decides which runs are looked up where; results do not depend on it.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "perplexity")
    often, seldom = common_runs(run_costs(count_runs(docs, text_col), work), common)
    measured, rare = os.path.join(work, "measured"), os.path.join(work, "rare")
    _measured(docs, often, keep, text_col, lang_col).withColumn("at", F.monotonically_increasing_id()).write.parquet(measured)
    found = spark.read.parquet(measured)
    (found.select("at", F.inline("rare")).join(seldom.select("key", F.col("cost").alias("each")), "key")
     .groupBy("at").agg(F.sum(F.col("times") * F.col("each")).alias("rest")).write.parquet(rare))
    cost = F.col("cost") + F.coalesce("rest", F.lit(0.0))
    found = (found.join(spark.read.parquet(rare), "at", "left")
             .withColumn("surprise", F.when(F.col("n_runs") > 0, cost / F.col("n_runs") / ORDER)))
    return _with_verdict(found, work).select("row", *MEASURES, "surprise", "base_failed", "kept")
