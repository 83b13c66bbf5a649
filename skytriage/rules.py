"""Triage rule sets: polarity words, department keywords and priority phrases.

The rules normally come from the ``triage_lexicon`` table (columns ``list_name``,
``term``, ``department``, ``weight``, ``list_order``).  The table is a small,
fixed configuration, so it is read once on the driver (its size is checked) and
turned into literal arrays.  Every rule then runs as a built-in Spark expression
on the executors: no join, no shuffle and no Python worker per row.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

# A rule table larger than this is not a configuration table; refuse to inline it.
MAX_LEXICON_ROWS = 20_000

# The word that, together with an hour phrase, makes a clause urgent.
DELAY_WORD = "delay"

# The department of service complaints when the rule table names none.
DEFAULT_SERVICE_DEPARTMENT = "Customer Experience"
# Departments (by routing rank) where a confident negative clause is HIGH.
HIGH_RANKS = (1, 2, 3)


@dataclass(frozen=True)
class Department:
    rank: int
    name: str
    # (term, weight) pairs; a term counts once per clause however often it occurs.
    keywords: tuple[tuple[str, float], ...]


@dataclass(frozen=True)
class Lexicon:
    positive: tuple[str, ...]
    negative: tuple[str, ...]
    departments: tuple[Department, ...]
    urgent: tuple[str, ...]
    urgent_delay: tuple[str, ...]
    high: tuple[str, ...]
    service_high: tuple[str, ...]
    service_department: str = DEFAULT_SERVICE_DEPARTMENT
    high_ranks: tuple[int, ...] = field(default=HIGH_RANKS)
    delay_word: str = DELAY_WORD

    @property
    def department_names(self) -> list[str]:
        return [d.name for d in self.departments]

    @property
    def default_department(self) -> str:
        return self.service_department

    @staticmethod
    def from_rows(rows) -> "Lexicon":
        """Build rules from ``triage_lexicon`` rows (dicts or Rows)."""
        lists: dict[str, list] = {}
        for r in rows:
            r = r.asDict() if hasattr(r, "asDict") else dict(r)
            lists.setdefault(r["list_name"], []).append(r)

        def terms(name):
            items = sorted(lists.get(name, []), key=lambda r: (r["list_order"], r["term"]))
            seen, out = set(), []
            for r in items:
                t = r["term"].lower()
                if t not in seen:
                    seen.add(t)
                    out.append(t)
            return tuple(out)

        # Departments are identified by their routing rank; an entry may omit the name.
        by_rank: dict[int, dict[str, float]] = {}
        names: dict[int, str] = {}
        for r in lists.get("department", []):
            rank = int(r["list_order"])
            kw = by_rank.setdefault(rank, {})
            term = r["term"].lower()
            kw[term] = max(float(r["weight"]), kw.get(term, 0.0))
            if r.get("department") and rank not in names:
                names[rank] = r["department"]
        depts = tuple(Department(rank, names.get(rank, f"Department {rank}"), tuple(sorted(kw.items())))
                      for rank, kw in sorted(by_rank.items()))
        service = [r["department"] for r in lists.get("service_high_phrase", []) if r.get("department")]
        return Lexicon(
            positive=terms("positive"), negative=terms("negative"), departments=depts,
            urgent=terms("urgent_phrase"), urgent_delay=terms("urgent_delay_phrase"),
            high=terms("high_phrase"), service_high=terms("service_high_phrase"),
            service_department=service[0] if service else DEFAULT_SERVICE_DEPARTMENT,
        )

    @staticmethod
    def from_table(df: DataFrame) -> "Lexicon":
        """Read a ``triage_lexicon`` DataFrame after checking that it is a small table."""
        rows = df.select("list_name", "term", "department", "weight", "list_order") \
                 .limit(MAX_LEXICON_ROWS + 1).collect()
        if len(rows) > MAX_LEXICON_ROWS:
            raise ValueError(
                f"triage lexicon has more than {MAX_LEXICON_ROWS} rows; it is meant to be a small rule table")
        return Lexicon.from_rows(rows)
