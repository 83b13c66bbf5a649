"""Manifest, repeat detection and compression quality against plain computations."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skytriage.llm import compression_quality, merkle_manifest, queries, repeat_runs


# ---------------------------------------------------------------- manifest

def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0]


def proofs(rows):
    return merkle_manifest.prove(rows, merkle_manifest.leaf_hash(F.col("id"), F.col("text")),
                                 rows.columns, id_col="id", group_col="kind")


def test_manifest_root_and_proofs(spark):
    # Made up: two groups beyond one block of slots, ids of either sign and far apart, shared and null ids, copies.
    random.seed(3)
    ids = random.sample(range(-5000, 5000), 1500) + [2**63 - 1, -2**63, 2**40, None, None, 7, 7, 7, 8, 8]
    rows = [(i, random.choice(["a", "b"]) if k % 9 else None, f"text {k % 400}") for k, i in enumerate(ids)] + [(8, "a", "copy")] * 5
    docs = spark.createDataFrame(rows, "id long, kind string, text string")
    found = proofs(docs).select("row.*", "leaf", "subroot", "root", merkle_manifest.fold(F.col("leaf"), F.col("path")).alias("folded"),
                                F.size("path").alias("depth")).collect()
    assert sorted(map(str, [(r["id"], r["kind"], r["text"]) for r in found])) == sorted(map(str, rows))

    def own(r):
        return digest(*["-" if v is None else f"{len(str(v))}:{v}" for v in (r[0], r[2])])
    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append(r)
    subroots = {g: root_of([own(r) for r in sorted(members, key=lambda r: (r[0] is not None, r[0] or 0, own(r)))])
                for g, members in groups.items()}
    root = root_of([subroots[g] for g in (None, "a", "b")])
    for r in found:
        assert (r["leaf"], r["subroot"], r["root"], r["folded"]) == (own((r["id"], r["kind"], r["text"])), subroots[r["kind"]], root, root)


def test_manifest_detects_any_change_and_takes_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (2, "a", "y"), (3, "b", "z")], "id long, kind string, text string")
    found = proofs(docs).withColumn("forged", merkle_manifest.fold(merkle_manifest.leaf_hash(F.col("row.id"), F.lit("other")), F.col("path")))
    assert found.where("forged = root").count() == 0
    assert proofs(docs.limit(0)).count() == 0
    one = proofs(docs.limit(1)).first()
    assert one["leaf"] == one["subroot"] == one["root"] and one["path"] == []
    clash = docs.select("id", "kind", "text", F.lit(1).alias("node"), F.lit(2).alias("tree"), F.lit(3).alias("row"), F.lit(4).alias("place"))
    assert {tuple(r["row"]) for r in proofs(clash).collect()} == {(*r, 1, 2, 3, 4) for r in docs.collect()}


# ---------------------------------------------------------------- repeated runs

def plain_runs(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(6, 4 * q) and not any(q % p == 0 and words[i:j + q - p] == words[i + p:j + q] for p in range(1, q)):
                found.append((i, j - i + q, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_plain_search(spark):
    random.seed(11)
    texts = [None, "", " \n ", "one", "a b a b a b a b", "x " * 5, "x " * 6]
    for _ in range(300):
        words = random.choices("abcdef"[:random.randint(1, 6)], k=random.randint(0, 40))
        for _ in range(random.randint(0, 3)):
            turn, at = random.choices("abxyz", k=random.randint(1, 9)), random.randint(0, len(words))
            words[at:at] = (turn * 9)[:random.randint(2 * len(turn), 6 * len(turn) + 3)]
        texts.append(random.choice([" ", "\n", " \t"]).join(words))
    docs = spark.createDataFrame([(k, t, "mine") for k, t in enumerate(texts)], "id int, text string, runs string")
    for r in repeat_runs.collapse_runs(docs, docs.columns).collect():
        words = (r["row"]["text"] or "").split()
        runs = plain_runs(words)
        gone = {i for s, length, q in runs for i in range(s + q, s + length)}
        assert [tuple(x) for x in r["runs"]] == runs
        assert r["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)
        assert r["n_words"] == len(words) and r["row"]["runs"] == "mine"
    assert repeat_runs.collapse_runs(docs.limit(0), ["id"]).count() == 0


def test_long_turns_in_a_long_text():
    words = np.random.default_rng(1).integers(0, 40, 200_000)
    words[5_000:5_000 + 4 * 9_001] = np.tile(words[:9_001], 4)
    runs = repeat_runs.find_runs(words, np.zeros(len(words), int))
    assert [9_001] == [q for _, _, q in runs if q > 10]


def test_run_summary_breaks_ties_by_start(spark):
    docs = spark.createDataFrame([(1, "a a a a a a x b b b b b b"), (2, "plain text"), (3, None)], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in queries.repeated_runs(docs).collect()}
    assert tuple(rows[1])[1:6] == (2, 0, 6, 1, 6000)
    assert tuple(rows[2])[1:6] == tuple(rows[3])[1:6] == (0, None, None, None, None)
    assert rows[1]["runs_sha256"] == digest("0,6,1\n7,6,1\n") and rows[1]["collapsed_sha256"] == digest("a x b")


# ---------------------------------------------------------------- quality by compression

def made_texts(n, seed):
    """Made-up sentences of a small vocabulary; every third text has signs after its words."""
    r = random.Random(seed)
    words = ["".join(r.choices("abcdefghijklmnop", k=r.randint(2, 7))) for _ in range(400)]
    out = []
    for k in range(n):
        text = [r.choice(words) for _ in range(r.randint(30, 200))]
        out.append((k, " ".join(w + "###" if k % 3 == 0 else w for w in text), int(k % 3 > 0)))
    return out


def test_quality_of_unseen_texts(spark):
    docs = spark.createDataFrame(made_texts(900, 1), "doc_id long, text string, quality int")
    odd = spark.createDataFrame([(None, "x", 1), (5000, None, 1), (5001, "x", None), (1, "other text", 1)], docs.schema)
    learn = docs.where("doc_id < 600").unionByName(odd).repartition(3)
    model = compression_quality.fit(learn.drop("quality"), learn.drop("text"))
    found = compression_quality.score(docs.withColumn("saved", F.lit("mine")), model, ["doc_id", "quality", "saved"]).where("row.doc_id >= 600")
    right = found.where((F.col("quality") >= 0.3).cast("int") == F.col("row.quality")).count()
    assert right >= 0.97 * 300
    again = compression_quality.fit(learn.drop("quality").repartition(5), learn.drop("text"))
    assert (again.slope, again.intercept, again.good) == (model.slope, model.intercept, model.good)
    edge = compression_quality.score(odd, model, ["doc_id"]).collect()
    assert len(edge) == 4 and all(0 <= r["quality"] <= 1 for r in edge)
    assert compression_quality.score(docs.limit(0), model, ["doc_id"]).count() == 0


@pytest.mark.parametrize("labels, share", [([], 0.5), ([1, 1], 1.0), ([0, 0, 0], 0.0)])
def test_quality_without_both_classes(spark, labels, share):
    rows = [(k, "some words", q) for k, q in enumerate(labels)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = compression_quality.fit(docs, docs.select("doc_id", "quality"))
    texts = spark.createDataFrame([("a",), (None,)], "text string")
    assert [r["quality"] for r in compression_quality.score(texts, model, ["text"]).collect()] == pytest.approx([share] * 2, abs=1e-5)
