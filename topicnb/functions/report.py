"""The one-line accuracy report ``Percent correct: C/T = P%``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCIENTIFIC = r"^([0-9])\.([0-9]+)E-([0-9]+)$"


def plain_decimal(value: Column) -> Column:
    """Shortest round-trip decimal of a double in [0, 1e7), never scientific.

    Spark already prints the shortest round-trip digits, switching to
    ``d.dddE-k`` below 1e-3; that form is rewritten as ``0.000ddd``.
    """
    text = value.cast("string")
    lead = F.regexp_extract(text, _SCIENTIFIC, 1)
    rest = F.regexp_extract(text, _SCIENTIFIC, 2)
    exponent = F.regexp_extract(text, _SCIENTIFIC, 3)
    digits = F.rtrim(F.concat(lead, rest), F.lit("0"))
    expanded = F.concat(F.lit("0."), F.repeat(F.lit("0"), exponent.cast("int") - 1), digits)
    return F.when(text.rlike(_SCIENTIFIC), expanded).otherwise(text)


def accuracy_report(correct: Column, total: Column) -> Column:
    """The report line, NULL when nothing was scored."""
    percent = correct.cast("double") / total.cast("double") * F.lit(100.0)
    line = F.concat(F.lit("Percent correct: "), correct.cast("string"), F.lit("/"),
                    total.cast("string"), F.lit(" = "), plain_decimal(percent), F.lit("%"))
    return F.when(total > 0, line)
