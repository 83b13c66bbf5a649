"""Lexicon matching expressions.

A term made only of word characters is found by intersecting the clause's token
array with a literal array of terms, one vectorised set operation for a whole list.
A term with other characters ("in-flight", "check-in") is found with one regular
expression guarded by word-character look-arounds.  Repeats count once.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from . import string_array
from .text import WORD_CHARS

_SIMPLE = re.compile(r"\w+")


def is_simple_term(term: str) -> bool:
    return bool(_SIMPLE.fullmatch(term))


def java_quote(s: str) -> str:
    """Quote a literal for a Java regular expression."""
    if "\\E" not in s:
        return "\\Q" + s + "\\E"
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in s)


def whole_word_pattern(term: str) -> str:
    return f"(?<![{WORD_CHARS}]){java_quote(term)}(?![{WORD_CHARS}])"


def _str_array(values) -> Column:
    return string_array(values)


def distinct_hits(tokens: Column, lowered: Column, terms) -> Column:
    """Number of distinct terms found as whole words (int)."""
    terms = list(dict.fromkeys(terms))
    simple = [t for t in terms if is_simple_term(t)]
    other = [t for t in terms if not is_simple_term(t)]
    parts = []
    if simple:
        parts.append(F.size(F.array_intersect(tokens, _str_array(simple))))
    for t in other:
        # The substring test is cheap and short-circuits the pattern for most clauses.
        hit = lowered.contains(t) & lowered.rlike(whole_word_pattern(t))
        parts.append(F.when(hit, F.lit(1)).otherwise(F.lit(0)))
    if not parts:
        return F.lit(0)
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total.cast("int")


def weighted_hits(tokens: Column, lowered: Column, keywords) -> Column:
    """Sum of weights of the (term, weight) pairs found as whole words (double)."""
    by_weight: dict[float, list[str]] = {}
    for term, weight in keywords:
        by_weight.setdefault(float(weight), []).append(term)
    parts = []
    for weight, terms in sorted(by_weight.items()):
        parts.append(distinct_hits(tokens, lowered, terms).cast("double") * F.lit(weight))
    if not parts:
        return F.lit(0.0)
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


def contains_any(lowered: Column, phrases) -> Column:
    """True when any phrase occurs as a substring."""
    phrases = list(phrases)
    if not phrases:
        return F.lit(False)
    cond = lowered.contains(phrases[0])
    for p in phrases[1:]:
        cond = cond | lowered.contains(p)
    return cond
