"""Merkle manifest of a dataset: one root that commits to every row, and a proof for each row.

Rows are leaves, grouped (by source) and ordered by their integer id.  A leaf's place is found
without sorting the rows: the ids of each group become a bitmap of 64-bit words, merged by
bitwise or; running totals of the words' set bits form a directory; and a row's place is the
total before its word plus the bits below its own.  Places then key arrays of up to
``BLOCK`` slots, each of which one task reduces by ``LEVELS`` levels of the tree at once.

Everything between the steps is written to the cluster's shared folder, so a lost executor
repeats one step only.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytriage.sources.tables import new_work_dir

FAN_OUT = 3
LEVELS = 6
BLOCK = FAN_OUT ** LEVELS
#: The directory adds up words within spans of 2**SPAN_BITS, then whole spans, so no window holds more rows than that.
SPAN_BITS = 20


def leaf_hash(*values: Column) -> Column:
    """SHA-256 of a row's values, each written as ``-`` if null, else as byte count, colon and text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its ``path``: each step's siblings before and after the node."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(path: Column) -> Column:
    """All siblings of a path as one text, level by level, left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def numbered(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """The rows with ``number``, gapless from 0 by the given order, which should be total."""
    spread = _stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                     .withColumn("_at", F.monotonically_increasing_id()), path)
    part = F.shiftright("_at", 33)
    sizes = spread.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")  # one row per partition
    starts = sizes.select("_part", before.alias("_before"))
    return (spread.join(F.broadcast(starts), part == F.col("_part"))
            .withColumn("number", F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1))
            .drop("_at", "_part", "_before"))


def bitmap_directory(words: DataFrame) -> DataFrame:
    """Adds ``before`` to each tree's bitmap words: how many rows lie in the tree's earlier words.

    Words are added up by span and spans by region, so that no window gets more than
    2**SPAN_BITS rows however many ids there are.
    """
    def running(rows: DataFrame, order: str, within: list[str]) -> DataFrame:
        return rows.withColumn("before", F.sum("n").over(Window.partitionBy("tree", *within).orderBy(order)) - F.col("n"))

    def beyond(rows: DataFrame, order: str, within: str, above: DataFrame) -> DataFrame:
        start = above.select("tree", within, F.col("before").alias("start"))
        return (running(rows, order, [within]).join(start, ["tree", within])
                .withColumn("before", F.col("before") + F.col("start")).drop("start", within))

    words = words.withColumn("span", F.shiftright("word", SPAN_BITS))
    spans = words.groupBy("tree", "span").agg(F.sum("n").alias("n")).withColumn("region", F.shiftright("span", SPAN_BITS))
    regions = running(spans.groupBy("tree", "region").agg(F.sum("n").alias("n")), "region", [])
    return beyond(words, "word", "span", beyond(spans, "span", "region", regions))


def placed(leaves: DataFrame, words: DataFrame, work: str) -> DataFrame:
    """Adds ``place``, each leaf's position in its tree, by a rank query on the bitmap.

    A bitmap can't tell rows with the same id apart.  The rows of a word that holds such ids are
    ordered by id, then leaf.
    """
    found = leaves.join(bitmap_directory(words), ["tree", "word"])
    alone = F.bit_count("bits") == F.col("n")
    lower = F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(F.expr("shiftleft(-1L, bit)"))))
    out = found.where(alone).withColumn("place", F.col("before") + lower)
    if not words.where(~alone).isEmpty():
        shared = numbered(found.where(~alone), ["tree", "word", "bit", "node", "copy"], os.path.join(work, "shared_ids"))
        first = shared.groupBy("tree", "word").agg(F.min("number").alias("first"))
        out = out.unionByName(shared.join(first, ["tree", "word"])
                              .withColumn("place", F.col("before") + F.col("number") - F.col("first")).drop("number", "first"))
    return out.select("tree", "place", "node", "row")


def _height(n: int) -> int:
    h = 0
    while FAN_OUT ** h < n:
        h += 1
    return h


def _reduced(nodes: list[str], levels: int) -> list[list[str]]:
    """The nodes of a block and of ``levels`` levels above them."""
    out = [nodes]
    for _ in range(levels):
        nodes = [hashlib.sha256("".join(nodes[k:k + FAN_OUT]).encode()).hexdigest() for k in range(0, len(nodes), FAN_OUT)]
        out.append(nodes)
    return out


def _each_block(blocks: DataFrame, steps: int, emit, schema: str) -> DataFrame:
    """Applies ``emit(levels of nodes, block, order of its slots)`` to every slot array.

    ``steps`` is how many times the trees were reduced before.
    """
    names = blocks.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                block = {n: c[k] for n, c in zip(names, batch.columns, strict=True)}
                slots = block["slots"].values
                slots = slots.take(pa.compute.sort_indices(slots.field("slot")))
                levels = min(LEVELS, max(0, _height(block["n"].as_py()) - steps * LEVELS))
                yield emit(_reduced(slots.field("node").to_pylist(), levels), block, slots)

    return blocks.mapInArrow(run, schema)


def grow(nodes: DataFrame, sizes: DataFrame, work: str) -> tuple[list[DataFrame], DataFrame]:
    """Reduces every tree to its root: the slot arrays of each step, and (tree, node) of the roots.

    ``sizes`` holds the number of leaves (``n``) of each tree.
    """
    def top(levels: list[list[str]], block: dict, slots: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"tree": [block["tree"].as_py()], "place": [block["block"].as_py()], "node": levels[-1]})

    steps = max(1, -(-_height(sizes.agg(F.max("n")).first()[0] or 0) // LEVELS))
    blocks = []
    for step in range(steps):
        slot = F.struct((F.col("place") % BLOCK).cast("int").alias("slot"), *[c for c in nodes.columns if c not in ("tree", "place")])
        found = nodes.groupBy("tree", F.expr(f"place div {BLOCK}").alias("block")).agg(F.collect_list(slot).alias("slots"))
        blocks.append(_stored(found.join(sizes, "tree"), os.path.join(work, f"step{step}")))
        nodes = _each_block(blocks[-1], step, top, "tree string, place long, node string")
    return blocks, nodes.select("tree", "node")


def descend(blocks: list[DataFrame], roots: DataFrame) -> DataFrame:
    """(tree, node, row, path) of every leaf; ``roots`` holds the path of each tree's own root."""
    above = roots.select("tree", F.lit(0).cast("long").alias("block"), F.col("path").alias("rest"))
    for step in range(len(blocks) - 1, -1, -1):
        row = "row" in blocks[step].schema["slots"].dataType.elementType.names

        def paths(levels: list[list[str]], block: dict, slots: pa.Array, row: bool = row) -> pa.RecordBatch:
            n, rest = len(slots), block["rest"].as_py()
            before, after = [], []
            for at in range(n):
                for nodes in levels[:-1]:
                    run, own = at - at % FAN_OUT, at % FAN_OUT
                    before.append("".join(nodes[run:run + own]))
                    after.append("".join(nodes[run + own + 1:run + FAN_OUT]))
                    at //= FAN_OUT
                before += [s["before"] for s in rest]
                after += [s["after"] for s in rest]
            steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
            each = len(levels) - 1 + len(rest)
            first = block["block"].as_py() * BLOCK
            out = {"tree": pa.array([block["tree"].as_py()] * n), "block": pa.array(range(first, first + n), pa.int64()),
                   "node": slots.field("node"),
                   "rest": pa.ListArray.from_arrays(pa.array(range(0, each * n + 1, each) if each else [0] * (n + 1), pa.int32()), steps)}
            return pa.RecordBatch.from_pydict(out | ({"row": slots.field("row")} if row else {}))

        schema = "tree string, block long, node string, rest array<struct<before: string, after: string>>"
        if row:
            schema += f", row {blocks[step].schema['slots'].dataType.elementType['row'].dataType.simpleString()}"
        above = _each_block(blocks[step].join(above.select("tree", "block", "rest"), ["tree", "block"]), step, paths, schema)
    return above.select("tree", "node", "row", F.col("rest").alias("path"))


def prove(docs: DataFrame, leaf: Column, keep: list[str], id_col: str = "doc_id", group_col: str = "source") -> DataFrame:
    """``row`` (the ``keep`` columns), ``leaf``, ``subroot`` (its group's), ``root`` and ``path`` of every row.

    ``leaf`` is the row's hash (see ``leaf_hash``).  Leaves ascend by id within their group, null first;
    every ``FAN_OUT`` neighbours become one node until one is left.  The groups' roots, ordered by
    group (null first), give the root in the same way.  ``fold(leaf, path)`` recomputes the root.
    Rows that share an id are leaves of their own, ordered by their hash.  An empty table has no rows.
    """
    spark: SparkSession = docs.sparkSession
    work = new_work_dir(spark, "manifest")
    number = F.col(f"`{id_col}`").cast("long")
    leaves = _stored(docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(f"`{group_col}`").cast("string")), F.lit("")).alias("tree"),
        # word 0 is for null ids, the others ascend from the smallest possible id
        F.coalesce(F.shiftright(number, 6) + ((1 << 57) + 1), F.lit(0)).alias("word"),
        F.coalesce(number.bitwiseAND(63), F.lit(0)).cast("int").alias("bit"),
        leaf.alias("node"), F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
        F.monotonically_increasing_id().alias("copy")), os.path.join(work, "leaves"))
    words = _stored(leaves.groupBy("tree", "word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"),
                                                       F.count(F.lit(1)).alias("n")), os.path.join(work, "bitmaps"))
    sizes = words.groupBy("tree").agg(F.sum("n").alias("n"))
    blocks, subroots = grow(placed(leaves, words, work), sizes, os.path.join(work, "groups"))

    groups = numbered(subroots, ["tree"], os.path.join(work, "subroots"))
    groups = groups.select(F.lit("").alias("tree"), F.col("number").alias("place"), "node", F.struct("tree").alias("row"))
    tops, root = grow(groups, groups.groupBy("tree").agg(F.count(F.lit(1)).alias("n")), os.path.join(work, "top"))
    nothing = F.array().cast("array<struct<before: string, after: string>>")
    known = descend(tops, root.withColumn("path", nothing)).join(root.select("tree", F.col("node").alias("root")), "tree")
    known = _stored(known.select("row.tree", F.col("node").alias("subroot"), "root", "path"), os.path.join(work, "roots"))
    return (descend(blocks, known).join(known.drop("path"), "tree")
            .select("row", F.col("node").alias("leaf"), "subroot", "root", "path"))
