"""Matching label strings to classes.

Two rules are supported:

- ``substring``: a document has class ``c`` when ``c`` occurs anywhere in its
  label string, case-sensitively (``C21,CCAT`` and ``MCAT2`` both match, for
  ``CCAT`` and ``MCAT``). This is the classic rule of the word-count
  classifier.
- ``code``: the label string is split at commas, each code is trimmed, and a
  document has class ``c`` when ``c`` equals one of the codes. Use it when
  codes overlap (``C22`` and ``C221``).
- ``array``: the labels are already an ``array<string>`` of codes, and a
  document has class ``c`` when the array contains ``c``.

The class list is a small driver-side parameter (the model's class domain), so
both rules compile to K plain comparisons per row with no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from topicnb.functions.text import label_codes

MATCH_RULES = ("substring", "code", "array")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_class(labels: str | Column, cls: str, rule: str = "substring") -> Column:
    """True when the labels carry the class; never NULL."""
    if rule == "array":
        return F.coalesce(F.array_contains(_col(labels), cls), F.lit(False))
    labels = F.coalesce(_col(labels), F.lit(""))
    if rule == "substring":
        return labels.contains(cls)
    if rule == "code":
        return F.array_contains(label_codes(labels), cls)
    raise ValueError(f"unknown match rule {rule!r}; use one of {MATCH_RULES}")


def matched_classes(labels: str | Column, classes: Sequence[str],
                    rule: str = "substring") -> Column:
    """Array of the classes a label string carries, in class-list order."""
    if not classes:
        raise ValueError("the class list is empty")
    labels = _col(labels)
    if rule == "code":
        codes = label_codes(labels)
        flags = [F.when(F.array_contains(codes, c), F.lit(c)) for c in classes]
    elif rule == "array":
        flags = [F.when(F.array_contains(labels, c), F.lit(c)) for c in classes]
    else:
        flags = [F.when(has_class(labels, c, rule), F.lit(c)) for c in classes]
    return F.array_except(F.array(*flags), F.array(F.lit(None).cast("string")))
