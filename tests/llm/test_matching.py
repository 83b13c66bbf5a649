"""Near-duplicates, personal data and vector search against brute force."""

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skytriage.llm import contextual_pii, minmax_dedup, posting_lists
from skytriage.llm.components import connected_components


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def slow_groups(texts, percent):
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group, [len(s) for s in sets]


@pytest.mark.parametrize(("block_sets", "percent"), [(2000, 85), (3, 85), (2000, 80)])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, block_sets, percent):
    monkeypatch.setattr(minmax_dedup, "BLOCK_SETS", block_sets)  # small blocks: clusters are compared in parts
    rng = np.random.Generator(np.random.PCG64(6))
    texts = [None, "", " \n", "One two", "one TWO", "one two three", "É a b c d", "é a b c d"]
    for _ in range(12):
        base = [f"w{k}" for k in rng.integers(0, 5000, 120)]
        for edits in rng.integers(0, 6, 6):
            copy = list(base)
            for at in rng.integers(0, 120, edits):
                copy[at] = f"x{rng.integers(0, 9999)}"
            texts.append(" ".join(copy))
    texts += texts[10:14]  # exact copies
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, component_id int")
    found = {r.doc_id: r for r in minmax_dedup.near_duplicates(docs, percent=percent).collect()}
    group, sizes = slow_groups(texts, percent)
    assert [found[i].component_id for i in range(len(texts))] == group
    assert [found[i].n_shingles for i in range(len(texts))] == sizes
    kept = minmax_dedup.without_near_duplicates(docs, percent=percent)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(group)


def test_the_asked_similarity_decides(spark):
    words = [f"w{k}" for k in range(49)]  # 45 shingles; the last 5 words changed leave 40 of 50
    short = "a b c d e f g h"  # 4 shingles, and 5 with one more word
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:-5] + list("vwxyz"))), (3, short), (4, short + " i")],
                                 "doc_id long, text string")
    kept = lambda percent: {r.doc_id for r in minmax_dedup.without_near_duplicates(docs, percent=percent).collect()}
    assert kept(80) == {1, 3} and kept(85) == {1, 2, 3, 4}


def test_repeated_rows_and_missing_ids(spark):
    text = "a b c d e f g"
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text), (None, None)], "doc_id long, text string")
    kept = minmax_dedup.without_near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0) for r in kept) == [0, 0, 1]
    assert minmax_dedup.near_duplicates(docs.where("false")).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (5, 5)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 1 for i in range(1, 61)} | {100: 100, 101: 100}


def checksum_ok(digits):
    return sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(reversed(digits))) % 10 == 0


FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(d := re.sub("[ -]", "", m)) <= 19 and checksum_ok(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
}

# Made-up addresses and numbers; the card numbers only have valid check digits.
PRIVATE = [None, "", "a@b.com_x@c.org d@e ..@a.b", "1.2.3.4.5.6.7.8 1.2.3.400 001.02.3.4", "😀 é a@b.co 4539148803436467",
           "+1 (487) 555-7209 é4539 1488 0343 6467x", "+12345678 +1.........", "9" * 3000, "1 " * 2000 + "a@b.c",
           "1.2.3." * 500, "@".join("ab") * 200]


def pattern_table(spark, *patterns):
    return spark.createDataFrame([(p,) for p in patterns], "pattern string")


def test_formats_equal_plain_regular_expressions(spark):
    docs = spark.createDataFrame(list(enumerate(PRIVATE)), "doc_id long, text string")
    found = contextual_pii.find_private(docs, pattern_table(spark), ["doc_id"]).select("row.doc_id", contextual_pii.span_list("base").alias("b"))
    for r in found.collect():
        want = sorted((m.start(), k, m.end(), kind) for k, (kind, (p, ok)) in enumerate(FORMATS.items())
                      for m in re.finditer(p, PRIVATE[r.doc_id] or "") if ok(m.group()))
        assert r.b == ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in want)


def test_seeds_teach_patterns_that_find_unseen_identifiers(spark):
    # Made-up member numbers follow the same words as valid addresses do.
    rows = [(i, f"please note member number 10.0.{i}.7 for later") for i in range(12)]
    rows += [(50, "her member number AB-90210 was lost"), (51, "in the year 2024 it rained"), (52, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    patterns = contextual_pii.trusted_patterns(docs)
    assert [r.pattern for r in patterns.collect()] == ["member number"]
    found = contextual_pii.find_private(docs, patterns, ["doc_id"]).select("row.doc_id", contextual_pii.masked("text", "spans").alias("t"))
    text = {r.doc_id: r.t for r in found.collect()}
    assert text[50] == "her member number [ID] was lost" and text[51] == rows[13][1] and text[52] == ""
    assert text[3] == "please note member number [IP] for later"


def masked_texts(docs, patterns):
    found = contextual_pii.find_private(docs, patterns, ["doc_id"])
    return [r.t for r in found.orderBy("row.doc_id").select(contextual_pii.masked("text", "spans").alias("t")).collect()]


def test_every_trusted_pattern_is_applied(spark):
    # Made-up contexts: each of 2,100 word pairs comes before three valid addresses and one unknown number.
    word = lambda k: "".join(chr(97 + k // 26**i % 26) for i in range(3))
    rows = [(4 * k + j, f"x{word(k)} code {f'10.{k % 250}.{k // 250}.{j}' if j else 'AB-90210'} ok") for k in range(2100) for j in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    patterns = contextual_pii.trusted_patterns(docs)
    assert patterns.count() == 2100
    assert masked_texts(docs.where("doc_id % 4 = 0"), patterns) == [f"x{word(k)} code [ID] ok" for k in range(2100)]


def test_identifiers_are_whole_tokens(spark):
    # Made-up identifiers.
    tokens = ["CLIENT90210", "902", "7" * 64, "12_3456", "a/b-1/22", "É77", "1"]
    rows = [(i, f"2 of: member number {t}, or (member number #{t}).") for i, t in enumerate(tokens)]
    docs = spark.createDataFrame([*rows, (90, "member number unknown 55"), (91, "a-" * 50_000)], "doc_id long, text string")
    assert masked_texts(docs, pattern_table(spark, "member number")) == [
        *["2 of: member number [ID], or (member number #[ID])."] * len(tokens), "member number unknown 55", "a-" * 50_000]


def test_private_data_runs_without_python_on_executors(spark):
    docs = spark.createDataFrame([(1, "x")], "doc_id long, text string")
    plan = contextual_pii.find_private(docs, pattern_table(spark, "a b"), ["doc_id"])._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas", plan)


def test_vector_search_finds_nearly_all_neighbours(spark):
    rng = np.random.Generator(np.random.PCG64(7))
    points = rng.normal(size=(3000, 16)).astype(np.float32) * rng.uniform(0.5, 2, (3000, 1)).astype(np.float32)
    points[1000:1500] = points[7]  # many copies: ties go to the smaller ids
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [None] * 16), (None, [1.0] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = posting_lists.search(vectors, F.col("vec_id") % 20 == 0, k=10).toPandas()
    x = points.astype(float)
    hits = 0
    for q in range(0, 3000, 20):
        own = found[found.query_id == q].sort_values("rank")
        score = (x * x[q]).sum(1)
        assert own["rank"].tolist() == list(range(1, 11)) and np.allclose(own.score, score[own.vec_id], rtol=1e-12)
        order = [i for i in np.lexsort((np.arange(3000), -score)) if i != q][:10]
        hits += len(set(order) & set(own.vec_id))
    assert hits >= 0.95 * 1500 and set(found.query_id) == set(range(0, 3000, 20))
    few = posting_lists.search(vectors.where("vec_id < 5"), F.col("vec_id") == 0, k=10)
    mixed = spark.createDataFrame([(k, [1.0] * (2 + k % 2)) for k in range(9)], "vec_id long, embedding array<double>")
    assert {tuple(r)[:3] for r in posting_lists.search(mixed, F.col("vec_id") < 2, k=2).collect()} == {(0, 1, 2), (0, 2, 4), (1, 1, 3), (1, 2, 5)}
    assert few.count() == 4 and posting_lists.search(vectors.where("false"), F.lit(True)).count() == 0


def test_small_isolated_groups_get_all_their_results(spark):
    values = np.eye(20)
    own = [0] * 5 + [1] + [2 + k % 18 for k in range(15_994)]  # five copies, a single vector, and many copies of the others
    vectors = spark.createDataFrame([(i, values[v].tolist()) for i, v in enumerate(own)], "vec_id long, embedding array<double>")
    found = posting_lists.search(vectors.union(vectors.where("vec_id = 3")), F.col("vec_id").isin(0, 5, 6), k=20).toPandas()
    assert found.groupby("query_id").vec_id.nunique().to_dict() == {0: 20, 5: 20, 6: 20} and len(found) == 60
    assert found[found.query_id == 0].sort_values("rank").vec_id.tolist()[:4] == [1, 2, 3, 4]


def test_small_groups_still_give_enough_neighbours(spark):
    # Made up: 16,000 unit vectors of 20 orthogonal values, one of which has only 14 copies.
    value = F.when(F.col("id") < 14, 0).otherwise(1 + F.col("id") % 19)
    vectors = spark.range(16_000).select(F.col("id").alias("vec_id"), F.transform(
        F.sequence(F.lit(0), F.lit(19)), lambda i: (i == value).cast("double")).alias("embedding"))
    found = posting_lists.search(vectors, F.col("vec_id").isin(0, 13, 20), k=20).groupBy("query_id").agg(F.count("*").alias("n"), F.sum("score").alias("s"))
    assert {tuple(r) for r in found.collect()} == {(0, 20, 13.0), (13, 20, 13.0), (20, 20, 20.0)}


def test_long_vectors_do_not_widen_the_search(spark, monkeypatch):
    rng = np.random.default_rng(2)
    points = np.eye(16)[rng.integers(0, 16, 16_000)] + 0.05 * rng.normal(size=(16_000, 16))
    points /= np.linalg.norm(points, axis=1)[:, None]
    points[5] *= 20
    vectors = spark.createDataFrame(pd.DataFrame({"vec_id": range(16_000), "embedding": points.tolist()}))
    fitted = []
    real = posting_lists.fit_centroids
    monkeypatch.setattr(posting_lists, "fit_centroids", lambda *a, **k: fitted.append(real(*a, **k)) or fitted[-1])
    found = posting_lists.search(vectors, F.col("vec_id") % 400 == 0, k=20).toPandas()
    product = points[::400] @ points.T
    product[np.arange(40), np.arange(0, 16_000, 400)] = -np.inf
    want = {(400 * q, v) for q, row in enumerate(np.argsort(-product, 1, kind="stable")[:, :20]) for v in row}
    assert len(found) == 800 and len(want & set(zip(found.query_id, found.vec_id, strict=True))) >= 0.9 * len(want)
    assert all((400 * q, 5) in want for q in range(40) if product[q, 5] > 1)
    usual = max(fitted, key=lambda c: len(c.points))
    searched = [len(usual.search(np.append(p, 0) * usual.length, posting_lists.SEARCH_RATIO)) for p in points[:2000:40]]
    assert np.mean(searched) < len(usual.points) / 4
