"""The smoothing formulas of the multinomial word-count model.

With ``N`` training documents, ``N_c`` of them in class ``c``, ``W_c`` token
occurrences in those documents, ``n(c, w)`` occurrences of token ``w`` among
them, ``V`` distinct training tokens and ``K`` classes::

    log_lik(c, w) = ln((n(c, w) + 1/V) / (W_c + 1))
    log_prior(c)  = ln((N_c + 1/K) / (N + 1))

This is an m-estimate with weight 1 and a uniform base rate, not add-one
smoothing: summed over the vocabulary, ``exp(log_lik)`` is 1 for every class.
A token never counted in ``c`` scores ``unseen(c) = -ln(V (W_c + 1))``, and
``log_lik(c, w) = unseen(c) + ln(1 + n(c, w) V)``. The second form lets a
document be scored from its counted tokens only: the unseen part is the
document length times a per-class constant.

With smoothing weight ``m``, ``log_lik(c, w) = ln((n(c, w) + m/V) / (W_c + m))``; both parts
of the second form take it as an argument.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def log_likelihood(n: Column, class_tokens: Column, vocab_size: Column) -> Column:
    return F.ln((n + F.lit(1.0) / vocab_size) / (class_tokens + F.lit(1.0)))


def log_prior(class_docs: Column, total_docs: Column, n_classes: Column) -> Column:
    return F.ln((class_docs + F.lit(1.0) / n_classes) / (total_docs + F.lit(1.0)))


def seen_gain(n: Column, vocab_size: float | Column, weight: float = 1.0) -> Column:
    """``ln(1 + n V / m)``: what a counted token adds on top of ``unseen``."""
    vocab_size = vocab_size if isinstance(vocab_size, Column) else F.lit(float(vocab_size))
    return F.log1p(n.cast("double") * vocab_size / F.lit(float(weight)))


def log_prior_value(class_docs: int, total_docs: int, n_classes: int) -> float:
    return math.log((class_docs + 1.0 / n_classes) / (total_docs + 1.0))


def unseen_value(class_tokens: int, vocab_size: int, weight: float = 1.0) -> float:
    return -math.log(float(vocab_size) * (class_tokens + weight) / weight)
