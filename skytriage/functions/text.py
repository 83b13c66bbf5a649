"""Text column expressions: review normalisation and clause splitting.

Everything here is a built-in Spark expression (Java regular expressions), so it
runs inside the JVM and, except for the array lambdas, inside whole-stage codegen.

Two regex dialects meet here.  Review cleaning uses ASCII classes (Java's default
``\\s`` and ``\\w``).  Clause splitting follows Unicode rules, so whitespace and word
characters are spelled out as Unicode classes below.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace: ASCII whitespace, the information separators, NEL and the
# Unicode space, line and paragraph separators.
WS_CHARS = r"\s\x0B\x1C-\x1F\x85\p{Z}"
WS = f"[{WS_CHARS}]"
# Unicode word character: letter, digit or underscore.
WORD_CHARS = r"\p{L}\p{N}_"
WORD = f"[{WORD_CHARS}]"
NON_WORD_RUN = f"[^{WORD_CHARS}]+"

# Clause delimiters, tried left to right; at one position the first listed form wins:
# a semicolon; a comma followed by a conjunction; whitespace then a conjunction or
# "and" + pronoun/article; a full stop and one space; a run of newlines.
# Every delimiter starts with whitespace, ";", "," or "."; the look-ahead lets the
# engine skip all other positions at once.  A form that may start with whitespace is tried
# only where whitespace starts or a match before has taken the start of it: after a full stop
# and its space, or at a sign right behind the last match.  It takes whitespace without giving
# it back.  The matches are the same, and a long run is passed over once.
CLAUSE_DELIMITER = (
    f"(?iu)(?=[{WS_CHARS};,.])(?:"
    rf"(?:(?<!{WS})|(?<=\. )|\G(?=[;,]))(?:"
    f"{WS}*+;{WS}*+"
    f"|{WS}*+,{WS}*+(?:but|however|although|while|and|yet){WS}*+"
    f"|{WS}++(?:but|however|although|while|and{WS}++you|and{WS}++they|and{WS}++we|and{WS}++my|and{WS}++the){WS}*+)"
    r"|\. "
    r"|\n++"
    ")"
)
# Leading characters stripped from each piece: @, whitespace, comma, full stop, hyphen.
CLAUSE_LEADING_JUNK = f"^[@{WS_CHARS},.\\-]+"
# An @ mention inside a clause.
MENTION_UNICODE = f"@{WORD}+"
# Shortest clause kept is one character longer than this.
MIN_CLAUSE_CHARS = 5


# The same Unicode whitespace, as the explicit set of its 29 characters.
WS_SET = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
          + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000")


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace (Spark's trim only removes spaces).

    A character-set trim, which is cheaper than a regular expression."""
    return F.btrim(c, F.lit(WS_SET))


def normalize_review(text: Column) -> Column:
    """Clean review text for training, search and dashboards.

    In order: ``&amp;`` -> " and "; ``&lt;``/``&gt;`` -> space; links -> space;
    ``@mentions`` -> space; anything but ASCII letters, digits, whitespace and
    ``.,!?'-`` -> space; whitespace runs -> one space; trim; lower-case.
    """
    # The entities are literal text, so plain replacement does; "&lt;" and "&gt;" cannot
    # overlap or be created by a replacement, so two passes equal one alternation.
    c = F.replace(text, F.lit("&amp;"), F.lit(" and "))
    c = F.replace(F.replace(c, F.lit("&lt;"), F.lit(" ")), F.lit("&gt;"), F.lit(" "))
    c = F.regexp_replace(c, r"https?://\S+|www\.\S+", " ")
    c = F.regexp_replace(c, r"@\w+", " ")
    c = F.regexp_replace(c, r"[^a-zA-Z0-9\s.,!?'-]", " ")
    c = F.trim(F.regexp_replace(c, r"\s+", " "))
    return F.lower(c)


# A character that stands in for delimiter matches before a one-character split.
SENTINEL = "\u0000"


def regex_split(c: Column, pattern: str) -> Column:
    """``split(c, pattern, -1)`` with the pattern compiled once per task.

    Spark hands ``split`` patterns to ``String.split``, which compiles them for every
    row; ``regexp_replace`` keeps its compiled pattern.  Matches are replaced by a
    sentinel and the text is split on that one character, which gives the same
    pieces.  Text that already holds the sentinel takes the plain path.
    """
    fast = F.split(F.regexp_replace(c, pattern, SENTINEL), SENTINEL, -1)
    return F.when(c.contains(SENTINEL), F.split(c, pattern, -1)).otherwise(fast)


def clean_piece(piece: Column) -> Column:
    """Tidy one raw clause: strip leading junk, drop @mentions, strip whitespace."""
    c = strip_ws(F.regexp_replace(piece, CLAUSE_LEADING_JUNK, ""))
    # Most clauses hold no "@", so the mention pattern runs only when one is present.
    return strip_ws(F.when(c.contains("@"), F.regexp_replace(c, MENTION_UNICODE, "")).otherwise(c))


def clause_pieces(text: Column) -> Column:
    """Array of the tidied clauses of a raw review that are long enough to keep (may be empty)."""
    pieces = regex_split(text, CLAUSE_DELIMITER)
    return F.filter(F.transform(pieces, clean_piece), lambda x: F.length(x) > MIN_CLAUSE_CHARS)


def with_fallback(pieces: Column, text: Column) -> Column:
    """The pieces, or the stripped text itself when no piece survives.

    ``pieces`` should be a column reference, so the splitting is not repeated."""
    return F.when(F.size(pieces) > 0, pieces).otherwise(F.array(strip_ws(text)))


def word_tokens(lowered: Column) -> Column:
    """Unicode word tokens of an already lower-cased text (empty strings possible at the ends)."""
    return regex_split(lowered, NON_WORD_RUN)
