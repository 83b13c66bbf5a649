"""Tokens, packing, text measures and language models on small made-up documents."""

import collections
import json
import math
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skytriage.llm import (best_fit_packing, feistel_shuffle, language_id, packed_output, perplexity_rules, prefix_bpe,
                           toxicity)
from skytriage.llm.text_arrays import text_blocks
from skytriage.llm.word_tokens import WordTokens, read_vocabulary

ODD = [None, "", " ", "\n\n", "a\x1cb c", "É é x́ ñ", "<|startoftext|> it's I'M 12 a b　c", "Σας İ ﬁ", "don 't 's  ",
       "​ a b\x85c", "漢字 😀😀\n\nx  y", "a b c d e f g h i " * 40, "x" * 5000, "é\xa0 \xa0z"]
SCHEMA = "doc_id long, text string, lang string, row string, score double"  # the last two clash with result names


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en" if i % 2 else None, "r", 0.5) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def bpe():
    return prefix_bpe.PrefixBpe(prefix_bpe.read_ranks())


def library_encoding(bpe):
    import tiktoken
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=bpe.ranks, special_tokens={})


def test_prefix_tables_encode_like_the_library_and_decode_back(spark, bpe):
    library = library_encoding(bpe)
    rows = prefix_bpe.encode_documents(documents(spark, ODD), prefix_bpe.read_ranks()).collect()
    assert len(rows) == len(ODD)
    for r in rows:
        text = ODD[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()


def test_appends_and_edits_keep_the_encoding_exact(bpe):
    library, rng = library_encoding(bpe), np.random.Generator(np.random.PCG64(4))
    parts = ["a", "ing", " ", "  ", "\n", "'s", "é", "漢", "12", "!", " the", "\xa0"]
    for _ in range(300):
        text = "".join(rng.choice(parts, rng.integers(0, 25)))
        a, b = sorted(rng.integers(0, len(text) + 1, 2))
        new = "".join(rng.choice(parts, rng.integers(0, 4)))
        edited = prefix_bpe.EditableText(bpe, text)
        edited.replace(a, b, new)
        assert edited.ids == library.encode_ordinary(text[:a] + new + text[b:])
        edited.append("ing it")
        assert edited.ids == library.encode_ordinary(edited.text)


def test_word_tokens_equal_the_tokenizers_library():
    from tokenizers import Tokenizer
    vocabulary = read_vocabulary()
    library = Tokenizer.from_str(vocabulary)
    library.encode_special_tokens = True
    for text, ids in zip(ODD, WordTokens(vocabulary).encode(pa.array(ODD)), strict=True):
        assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids
    words = [w.removesuffix("</w>") for w in list(json.loads(vocabulary)["model"]["vocab"])[::97]]
    for text, ids in zip(words, WordTokens(vocabulary).encode(pa.array(words)), strict=True):
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


def test_both_packings_keep_every_token_once(spark):
    texts = [*ODD, *ODD, *["some words of text " * (k % 9) for k in range(200)]]
    docs, vocabulary = documents(spark, texts), read_vocabulary()
    want = {i: [*ids.tolist(), 1] for i, ids in enumerate(WordTokens(vocabulary).encode(pa.array(texts)))}

    pieces = best_fit_packing.pack_documents(docs, vocabulary, length=64, open_sequences=4).collect()
    found, places = collections.defaultdict(list), collections.defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.piece)):
        assert p.start == len(found[p.doc_id])
        found[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
        places[p.sequence_id].append((p.offset, p.length))
    assert found == want
    for own in places.values():
        own.sort()
        assert [o for o, _ in own] == [0, *np.cumsum([n for _, n in own])[:-1]] and sum(n for _, n in own) <= 64

    found = collections.defaultdict(dict)
    for r in packed_output.packed_sequences(docs, vocabulary, length=64).collect():
        ids, positions = np.frombuffer(r.input_ids, "<u4"), np.frombuffer(r.position_ids, "<u2")
        for doc, start, a, b in zip(r.doc_ids, r.starts, [0, *r.segment_ends], r.segment_ends):
            found[doc][start] = ids[a:b].tolist()
            assert positions[a:b].tolist() == list(range(b - a))
    assert {d: [i for s in sorted(parts) for i in parts[s]] for d, parts in found.items()} == want


def test_best_fit_finds_the_least_sufficient_space():
    rng = np.random.Generator(np.random.PCG64(1))
    sizes = rng.integers(1, 65, 400).tolist()
    bins = packed_output.best_fit_decreasing(sizes, 64)
    assert sorted(i for b in bins for i in b) == list(range(400))
    assert all(sum(sizes[i] for i in b) <= 64 for b in bins)
    # by trying every open bin
    free = []
    for s in sorted(sizes, reverse=True):
        fits = [k for k, f in enumerate(free) if f >= s]
        if fits:
            free[min(fits, key=lambda k: free[k])] -= s
        else:
            free.append(64 - s)
    assert len(bins) == len(free)


def test_shuffle_is_a_bijection_with_equal_shards(spark):
    for n in (1, 2, 5, 1000):
        places = feistel_shuffle.permute(np.arange(n), n, 9)
        assert sorted(places) == list(range(n))
        assert (feistel_shuffle.row_at(places % 3, places // 3, n, 3, 9) == np.arange(n)).all()
    rows = feistel_shuffle.shard_rows(documents(spark, [*ODD, *ODD, None]), shards=4).collect()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.size == len((ODD[r.doc_id % len(ODD)] or "").encode()) + 1 or r.doc_id == 2 * len(ODD)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def slow_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    places = collections.defaultdict(list)
    for k in range(len(words) - 7):
        places[tuple(words[k:k + 8])].append(k)
    twice = {j for v in places.values() if len(v) > 1 for k in v for j in range(k, k + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(twice)}


def test_text_measures_equal_a_plain_count():
    texts = [*ODD, "a\n\nb # <x>\na\n a\na", "one two three four five six seven eight " * 3 + "end"]
    for row, block in text_blocks(pa.array(texts), block_bytes=200):
        found = perplexity_rules.text_measures(block)
        for i in range(block.n_docs):
            assert {m: int(found[m][i]) for m in perplexity_rules.MEASURES} == slow_measures(texts[row + i] or "")


def slow_costs(texts, order=perplexity_rules.ORDER):
    """Modified Kneser-Ney by its definition, with plain dictionaries: {run: negative log-probability}."""
    counts = {order: collections.Counter(r for t in texts for r in {t[i:i + order] for i in range(len(t) - order + 1)})}
    for m in range(order - 1, 0, -1):
        counts[m] = collections.Counter(r[1:] for r in counts[m + 1])
    chance, cost = {b"": 1 / 256}, {b"": 0.0}
    for m in range(1, order + 1):
        off = perplexity_rules.discounts(*[list(counts[m].values()).count(k) for k in (1, 2, 3, 4)])
        for run, n in counts[m].items():
            after = [c for r, c in counts[m].items() if r[:-1] == run[:-1]]
            left = sum(off[min(c, 3) - 1] for c in after)
            chance[run] = (n - off[min(n, 3) - 1] + left * chance[run[1:]]) / sum(after)
            cost[run] = cost.get(run[:-1], perplexity_rules.START_COST) - math.log(chance[run])
    return {r: cost[r] for r in counts[order]}


def test_run_costs_equal_the_definition_however_they_are_looked_up(spark, scratch):
    texts = ["the cat sat on the mat. " * 4, "a dog sat on a log, and the cat ran", "é ran", "dog", "", None,
             "the cat sat on the mat. " * 4]
    docs = documents(spark, texts)
    raw = [(t or "").encode() for t in texts]
    want = slow_costs(raw)
    found = perplexity_rules.run_costs(perplexity_rules.count_runs(docs), scratch + "/model").collect()
    assert {r.key.to_bytes(perplexity_rules.ORDER, "big"): pytest.approx(r.cost) for r in found} == want
    for common in (0, 30):
        for r in perplexity_rules.judge(docs, ["doc_id"], common=common).collect():
            runs = [want[t[i:i + 5]] for t in [raw[r.row.doc_id]] for i in range(len(t) - 4)]
            assert r.surprise == (pytest.approx(sum(runs) / len(runs) / 5) if runs else None)


def test_noise_in_a_rare_language_is_rejected_too(spark):
    rng = np.random.Generator(np.random.PCG64(8))
    words = ["river", "stone", "walks", "under", "green", "bridge", "where", "people", "often", "meet", "and", "talk"]
    rows = [(i, " ".join(rng.choice(words, 60)), "en") for i in range(150)]
    noise = " ".join("".join(chr(c) for c in rng.integers(33, 127, 8)) for _ in range(60))
    rows += [(200, noise, "zz"), (201, noise, "en"), (202, noise, None), (203, rows[0][1], "zz")]
    found = perplexity_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string"), ["doc_id"])
    assert {r.row.doc_id for r in found.where("kept and row.doc_id >= 200").collect()} == {203}


def test_quality_rules_reject_noise_and_keep_prose(spark):
    rng = np.random.Generator(np.random.PCG64(2))
    words = ["river", "stone", "walks", "under", "green", "bridge", "where", "people", "often", "meet", "and", "talk"]
    prose = [" ".join(rng.choice(words, 60)) for _ in range(150)]
    noise = ["".join(chr(c) for c in rng.integers(33, 127, 300)).replace("<", " ") + " q" * 30]
    rows = perplexity_rules.judge(documents(spark, [*prose, *noise, None, "short text"]), ["doc_id"]).collect()
    kept = {r.row.doc_id for r in rows if r.kept}
    assert len(rows) == 153 and len(kept & set(range(150))) >= 148 and not kept & {150, 151, 152}
    assert perplexity_rules.judge(documents(spark, []), ["doc_id", "score"]).count() == 0


def test_languages_are_told_apart_on_rows_not_learned_from(spark):
    rng = np.random.Generator(np.random.PCG64(3))
    parts = {"xx": ["thal", "wen", "ing", "oth"], "yy": ["ció", "ñado", "que", "los"]}
    texts = [(i, " ".join("".join(rng.choice(parts[lang], 2)) for _ in range(30)), lang)
             for i in range(400) for lang in [("xx", "yy")[i % 2]]]
    rows = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    model = language_id.fit(rows.where("doc_id < 300"))
    odd = spark.createDataFrame([(900, None, None), (901, "12 !!", None), (902, "", None)], rows.schema)
    found = {r.row.doc_id: r for r in language_id.predict(rows.where("doc_id >= 300").union(odd), model, ["doc_id"]).collect()}
    assert all(found[i].lang_pred == texts[i][2] for i in range(300, 400))
    assert {found[i].lang_pred for i in (900, 901, 902)} == {"und"}
    assert all(0 <= r.score <= 1 for r in found.values())


def toxicity_rows(spark):
    # Made-up sentences: insults are toxic; in the examples women are insulted more often than others.
    rng = np.random.Generator(np.random.PCG64(5))
    filler = ["table", "window", "garden", "paper", "morning", "coffee", "travel", "music", "winter", "letter"]
    rows = []
    for i in range(900):
        toxic = i % 3 == 0
        group = "women" if rng.random() < (0.9 if toxic else 0.1) else "men"
        words = [*rng.choice(filler, 6), group, *(["gruntbag"] if toxic and i % 2 else ["snotwit"] if toxic else [])]
        rows.append((i, " ".join(rng.permutation(words)), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_toxicity_does_not_follow_group_mentions(spark):
    rows = toxicity_rows(spark)
    probe = spark.createDataFrame([(1, "the women drink coffee"), (2, "the men drink coffee"), (3, "you gruntbag snotwit"),
                                   (4, None), (5, "")], "doc_id long, text string")

    def scores(weight):
        model = toxicity.fit(rows, rows, counterfactual_weight=weight)
        return {r.row.doc_id: r.toxicity for r in toxicity.score(probe, model, ["doc_id"]).collect()}

    plain, fair = scores(0.0), scores(4.0)
    logit = lambda p: np.log(p / (1 - p))
    assert abs(logit(fair[1]) - logit(fair[2])) < 0.5 * abs(logit(plain[1]) - logit(plain[2]))
    assert fair[3] > 0.9 and max(fair[1], fair[2]) < 0.5 and fair[4] == fair[5]


def test_empty_tables_give_empty_results(spark):
    empty = documents(spark, [])
    vocabulary = read_vocabulary()
    assert best_fit_packing.pack_documents(empty, vocabulary).count() == 0
    assert packed_output.packed_sequences(empty, vocabulary).count() == 0
    assert feistel_shuffle.shard_rows(empty).count() == 0
    assert prefix_bpe.encode_documents(empty, prefix_bpe.read_ranks()).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score(empty, toxicity.fit(empty, labels), ["doc_id"]).count() == 0
    assert language_id.predict(empty, language_id.fit(empty), ["doc_id"]).select(F.count("*")).first()[0] == 0
    assert os.environ["TOKENIZER_DIR"]
