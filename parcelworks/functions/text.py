"""Text matching used by the list searches.

Matching ignores letter case by comparing the Unicode upper case of both
sides, and treats every character of the search text literally (``%`` and
``_`` are not wildcards), so it uses ``contains`` rather than ``LIKE``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def icontains(col: Column, text: str) -> Column:
    """Case-insensitive literal substring test; null when ``col`` is null."""
    return F.upper(col).contains(F.upper(F.lit(text)))


def any_icontains(cols: list[Column], text: str) -> Column:
    """True when any of ``cols`` contains ``text`` ignoring case (nulls never match)."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(icontains(c, text), F.lit(False))
    return cond


_TERM = re.compile(r'"([^"]*)"|(\S+)')


def split_terms(query: str | None) -> list[str]:
    """Split a search query on white space; a double-quoted phrase stays one term.

    Quotes are removed and empty terms dropped. An unmatched quote is kept as
    part of the word it starts.
    """
    if not query:
        return []
    terms = []
    for quoted, word in _TERM.findall(query):
        term = quoted if quoted or word == "" else word
        if term:
            terms.append(term)
    return terms


def all_terms_match(cols: list[Column], terms: list[str]) -> Column:
    """Every term is contained (ignoring case) in at least one of ``cols``."""
    cond = F.lit(True)
    for term in terms:
        cond = cond & any_icontains(cols, term)
    return cond
