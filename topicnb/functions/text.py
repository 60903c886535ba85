r"""Line parsing and tokenization as column expressions.

A corpus line is ``labels<TAB>body``: it is cut at the first tab only, later
tabs belong to the body. The tokenizer splits the body on runs of ASCII white
space, deletes every character other than ``A-Z a-z 0-9 _`` from each piece
and drops pieces left empty. Case, order and repeats are kept, so
``U.S. don't e-mail 3.14`` gives ``US dont email 314`` and a no-break space
joins its neighbours instead of separating them.

Everything here is a built-in Spark expression and stays inside whole-stage
code generation; no higher-order function or Python UDF is involved.

Spark evaluates regular expressions with ``java.util.regex`` and no Unicode
flag, where ``\w`` is exactly ``[a-zA-Z_0-9]`` and ``\s`` exactly the six
ASCII white space characters. The predefined classes are used rather than
spelled-out ranges: they match the same characters and run about ten times
faster on long bodies.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white space characters that separate tokens and trim codes:
# space, tab, line feed, carriage return, vertical tab, form feed.
ASCII_SPACE = " \t\n\r\x0b\x0c"
# Java's \s: the same six characters.
_SPACE_CLASS = r"\s"
# Everything that is neither a token character nor ASCII white space.
_NON_TOKEN = r"[^\w\s]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tab_position(line: str | Column) -> Column:
    """1-based position of the first tab, 0 when the line has none."""
    return F.instr(_col(line), "\t")


def has_tab(line: str | Column) -> Column:
    return tab_position(line) > 0


def labels_part(line: str | Column) -> Column:
    """Text before the first tab (the label string)."""
    line = _col(line)
    return F.substring_index(line, "\t", 1)


def body_part(line: str | Column) -> Column:
    """Text after the first tab, verbatim."""
    line = _col(line)
    return line.substr(tab_position(line) + 1, F.length(line))


def tokens(text: str | Column) -> Column:
    """Word tokens of a body; NULL counts as the empty body."""
    text = F.coalesce(_col(text), F.lit(""))
    cleaned = F.regexp_replace(text, _NON_TOKEN, "")
    return F.array_remove(F.split(cleaned, _SPACE_CLASS + "+"), "")


def trim_ascii(c: str | Column) -> Column:
    """Remove leading and trailing ASCII white space."""
    return F.trim(_col(c), F.lit(ASCII_SPACE))


def label_codes(labels: str | Column) -> Column:
    """The comma-separated codes of a label string, each trimmed."""
    return F.split(trim_ascii(F.coalesce(_col(labels), F.lit(""))),
                   _SPACE_CLASS + "*," + _SPACE_CLASS + "*")
