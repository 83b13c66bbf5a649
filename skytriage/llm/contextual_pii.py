"""Personal data in texts: fixed formats, and identifiers found by the words before them.

Emails, IP addresses, payment cards and phone numbers are found by format.  They serve as
seeds: the two words before a seed form a lexical pattern.  Patterns and the number-like
tokens that follow them form a graph, over which scores are passed back and forth: a
pattern is as good as the share of its tokens known to be private, a token as good as its
best pattern.  Patterns that stay above a threshold mark further tokens whose format is unknown.

Everything is built from SQL functions.  The regular expressions start only at the
beginning of a run or right after the last match and never give back what they have
taken, so their time grows with the text's length alone.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytriage.sources.tables import new_work_dir

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
#: What makes a pattern trusted: its score, and how many different seeds follow it.
MIN_SCORE, MIN_SEEDS = 0.6, 3
#: A pattern's texts are dealt out over so many tasks, as some patterns stand in very many texts.
SALTS = 16

_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Signs that join the parts of an identifier.
_JOINS = "-_/.+#"
#: A whole token that holds a digit and may be an identifier, with the signs before it.
_TOKEN = (r"(?<![\p{L}\p{M}\p{N}_/.+#-])[\p{L}\p{M}_/.+#-]*+[0-9][\p{L}\p{M}\p{N}]*+"
          r"(?:[_/.+#-]++[\p{L}\p{M}\p{N}]++)*+")
_VALID = {
    "email": "true",
    "ip": r"forall(split(x.m, '\\.'), p -> length(ltrim('0', p)) <= 3 and int(concat('0', right(p, 3))) <= 255)",
    "card": r"length(translate(x.m, ' -', '')) between 12 and 19 and luhn_check(translate(x.m, ' -', ''))",
    "phone": r"length(regexp_replace(x.m, '[^0-9]', '')) between 9 and 15",
}
#: What a text needs to hold a format at all; others skip its regular expression.
_NEEDS = {"email": "contains({0}, '@')", "ip": r"{0} rlike '[0-9]\\.[0-9]'", "card": "{0} rlike '[0-9]'",
          "phone": "contains({0}, '+')", "id": "{0} rlike '[0-9]'"}
_SPAN = "struct<start:bigint,kind_order:int,end:bigint,kind:string>"


def _literal(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _matches(text: str, pattern: str, valid: str, span: str, kind: str) -> str:
    """SQL for the valid matches of a pattern, in order; ``kind`` is their type, ``span`` builds one.

    The pieces between the matches give the positions: ``a.at`` characters come before piece ``x.g``,
    and ``a.tail`` is the last of them.
    """
    p = _literal(pattern)
    start = "a.at + length(x.g)"
    return f"""transform(array(named_struct('m', regexp_extract_all({text}, {p}, 0), 'g', split({text}, {p}, -1))), s ->
        if(size(s.m) = 0, cast(array() as array<{kind}>),
           aggregate(arrays_zip(s.m, s.g), named_struct('at', 0L, 'tail', '', 'found', cast(array() as array<{kind}>)),
             (a, x) -> if(x.m is null, a, named_struct('at', {start} + length(x.m), 'tail', right(concat(a.tail, x.g, x.m), 60),
                'found', if({valid}, array_append(a.found, cast({span.replace('{start}', start)} as {kind})), a.found))),
             a -> a.found)))[0]"""


def _where_needed(text: str, kind: str, found: str, type_: str) -> str:
    return f"if({_NEEDS[kind].format(text)}, {found}, cast(array() as array<{type_}>))"


def format_spans(text: str) -> Column:
    """All spans of the four fixed formats in the (non-null) text column, by start and kind."""
    parts = []
    for k, kind in enumerate(KINDS):
        span = f"named_struct('start', {{start}}, 'kind_order', {k}, 'end', {{start}} + length(x.m), 'kind', '{kind}')"
        parts.append(_where_needed(text, kind, _matches(text, _PATTERNS[kind], _VALID[kind], span, _SPAN), _SPAN))
    return F.expr(f"array_sort(concat({', '.join(parts)}))")


_CANDIDATE = "struct<start:bigint,end:bigint,token:string,pattern:string>"


def _pattern(before: str) -> str:
    """SQL for the last two words of a text, in small letters without digits and signs."""
    words = rf"regexp_extract(right({before}, 60), '(\\S+\\s+\\S+)\\s*$', 1)"
    return rf"trim(regexp_replace(lower({words}), '[^\\p{{L}}]+', ' '))"


def candidates(text: str) -> Column:
    """Tokens with a digit and the pattern before each of them."""
    words, token = _pattern("concat(a.tail, x.g)"), f"ltrim('{_JOINS}', x.m)"
    span = (f"named_struct('start', {{start}} + length(x.m) - length({token}), 'end', {{start}} + length(x.m), "
            f"'token', {token}, 'pattern', {words})")
    return F.expr(_where_needed(text, "id", _matches(text, _TOKEN, "true", span, _CANDIDATE), _CANDIDATE))


def _overlaps(c: Column, spans: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"]))


def _with_spans(docs: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """``row`` (the ``keep`` columns), ``text``, ``spans`` and ``candidates``."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row") if keep else F.lit(None).alias("row"),
                       F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))
    return rows.withColumns({"spans": format_spans("text"), "candidates": candidates("text")})


def trusted_patterns(docs: DataFrame, text_col: str = "text", rounds: int = ROUNDS) -> DataFrame:
    """``pattern``: those that reliably come before private data, learned from all texts."""
    spark = docs.sparkSession
    work = new_work_dir(spark, "private_patterns")
    seeds = F.expr(f"""transform(spans, s -> named_struct('pattern', {_pattern("substring(text, int(greatest(s.start - 59, 1)), int(least(s.start, 60)))")},
        'token', substring(text, int(s.start + 1), int(s.end - s.start)), 'seed', true))""")
    others = F.transform(F.filter("candidates", lambda c: ~_overlaps(c, F.col("spans"))),
                         lambda c: F.struct(c["pattern"], c["token"], F.lit(False).alias("seed")))
    found = _with_spans(docs, text_col, []).select(F.explode(F.concat(seeds, others)).alias("c"))
    graph = found.select("c.*").where("pattern != ''").groupBy("pattern", "token").agg(F.max("seed").alias("seed"))
    graph.write.parquet(os.path.join(work, "graph"))
    graph = spark.read.parquet(os.path.join(work, "graph"))
    scored = graph.withColumn("score", F.col("seed").cast("double"))
    for k in range(rounds):
        # one more unknown example keeps rarely seen patterns down
        patterns = scored.groupBy("pattern").agg((F.sum("score") / (F.count("*") + 1)).alias("worth"),
                                                 F.count_if("seed").alias("seeds"))
        if k + 1 < rounds:
            tokens = graph.join(patterns, "pattern").groupBy("token").agg(F.max("worth").alias("worth"))
            scored = graph.join(tokens, "token").select(
                "pattern", "token", "seed", F.when(F.col("seed"), 1.0).otherwise(F.col("worth")).alias("score"))
            scored.write.parquet(os.path.join(work, f"scores-{k}"))
            scored = spark.read.parquet(os.path.join(work, f"scores-{k}"))
    best = patterns.where((F.col("worth") >= MIN_SCORE) & (F.col("seeds") >= MIN_SEEDS)).select("pattern")
    best.write.parquet(os.path.join(work, "trusted"))
    return spark.read.parquet(os.path.join(work, "trusted"))


def _trusted_by_text(docs: DataFrame, patterns: DataFrame, text_col: str) -> DataFrame:
    """``text_hash, trusted``: the trusted patterns in the texts that have any.

    Texts that share a hash share their patterns, which are trusted all the same.
    """
    path = os.path.join(new_work_dir(docs.sparkSession, "private_texts"), "trusted")
    texts = docs.select(F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))
    own = texts.select(F.xxhash64("text").alias("text_hash"), F.explode(
        F.array_distinct(F.transform(candidates("text"), lambda c: c["pattern"]))).alias("pattern")).where("pattern != ''").distinct()
    own = own.withColumn("salt", F.pmod("text_hash", F.lit(SALTS)))
    salted = patterns.select("pattern").distinct().withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    found = own.join(salted, ["pattern", "salt"]).groupBy("text_hash").agg(F.collect_set("pattern").alias("trusted"))
    found.write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def find_private(docs: DataFrame, patterns: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """``row`` (the ``keep`` columns), ``text``, ``base`` (spans by format) and ``spans`` (all of them).

    Spans count code points from 0, ends excluded, and are sorted by start.  Tokens found by
    a trusted pattern have the kind ``id`` and never overlap the others.  A null text counts
    as empty; repeated rows are searched alike.
    """
    rows = _with_spans(docs, text_col, keep).withColumn("text_hash", F.xxhash64("text"))
    rows = rows.join(_trusted_by_text(docs, patterns, text_col), "text_hash", "left")
    trusted = F.coalesce("trusted", F.array().cast("array<string>"))
    more = F.filter("candidates", lambda c: F.array_contains(trusted, c["pattern"]) & ~_overlaps(c, F.col("spans")))
    more = F.transform(more, lambda c: F.struct(c["start"], F.lit(len(KINDS)).alias("kind_order"), c["end"], F.lit("id").alias("kind")))
    return rows.select("row", "text", F.col("spans").alias("base"), F.array_sort(F.concat("spans", more)).alias("spans"))


def count_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def span_list(spans: str) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: str, spans: str) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    return F.expr(f"""if(size({spans}) = 0, {text}, aggregate({spans},
        named_struct('at', 0L, 'parts', cast(array() as array<string>)),
        (a, s) -> if(s.end <= a.at, a, named_struct('at', s.end, 'parts', if(s.start < a.at, a.parts, array_append(a.parts,
            concat(substring({text}, int(a.at + 1), int(s.start - a.at)), '[', upper(s.kind), ']'))))),
        a -> concat(array_join(a.parts, ''), substring({text}, int(a.at + 1)))))""")
