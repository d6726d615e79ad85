"""Losses of a margin m against a label, and their derivatives with respect to m.

| loss     | value                                  | derivative r         |
| squared  | (m - y)^2 / 2                          | m - y                |
| logistic | max(m, 0) - y*m + log1p(exp(-|m|))     | sigmoid(m) - y       |
| hinge    | max(0, 1 - s*m), s = 2y - 1            | -s if s*m < 1 else 0 |

Binary labels are 0/1. The logistic value is written in its overflow-free form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOSSES = ("squared", "logistic", "hinge")


def sigmoid(m: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-m))


def logistic_loss(m: Column, y: Column) -> Column:
    return F.greatest(m, F.lit(0.0)) - y * m + F.log1p(F.exp(-F.abs(m)))


def loss_value(loss: str, m: Column, y: Column) -> Column:
    if loss == "squared":
        return (m - y) * (m - y) / F.lit(2.0)
    if loss == "logistic":
        return logistic_loss(m, y)
    if loss == "hinge":
        s = F.lit(2.0) * y - F.lit(1.0)
        return F.greatest(F.lit(0.0), F.lit(1.0) - s * m)
    raise ValueError(f"unknown loss {loss!r}; expected one of {LOSSES}")


def loss_derivative(loss: str, m: Column, y: Column) -> Column:
    if loss == "squared":
        return m - y
    if loss == "logistic":
        return sigmoid(m) - y
    if loss == "hinge":
        s = F.lit(2.0) * y - F.lit(1.0)
        return F.when(s * m < F.lit(1.0), -s).otherwise(F.lit(0.0))
    raise ValueError(f"unknown loss {loss!r}; expected one of {LOSSES}")
