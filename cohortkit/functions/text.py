"""Keyword predicates over free text.

Matching is a plain substring test after Unicode lower-casing: no trimming and no accent
or look-alike folding, so a Greek capital alpha never matches a Latin 'a'. NULL text
never matches.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortkit.functions.timeops import ColumnOrName, _col


def fold_case(text: ColumnOrName) -> Column:
    """Lower-case every letter by the Unicode default case mapping; NULL stays NULL."""
    return F.lower(_col(text))


def _tests(text: ColumnOrName, words: list[str] | tuple[str, ...]) -> list[Column]:
    if not words:
        raise ValueError("a keyword set needs at least one word")
    folded = fold_case(text)
    return [folded.contains(w.lower()) for w in words]


def contains_all(text: ColumnOrName, words: list[str] | tuple[str, ...]) -> Column:
    """True when the folded text holds every word; NULL for NULL text."""
    return reduce(and_, _tests(text, words))


def contains_any(text: ColumnOrName, words: list[str] | tuple[str, ...]) -> Column:
    """True when the folded text holds at least one word; NULL for NULL text."""
    return reduce(or_, _tests(text, words))
