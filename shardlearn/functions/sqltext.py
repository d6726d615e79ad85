"""Per-round expressions written as Spark SQL text.

Iterative trainers rebuild their expressions every round with new weights.
Parsing one SQL string per column is far cheaper on the driver than composing
the same expression from hundreds of Column objects, and yields the same
plan. Numbers are written as exact double literals (``D`` suffix), never as
decimals.
"""

from __future__ import annotations

from collections.abc import Sequence


def num(v: float) -> str:
    return f"({float(v)!r}D)"


def dot(col: str, weights: Sequence[float], bias: float = 0.0) -> str:
    """bias + sum_j weights[j] * col[j] (zero weights skipped)."""
    terms = [num(bias)] + [f"{col}[{j}] * {num(w)}" for j, w in enumerate(weights) if w != 0.0]
    return "(" + " + ".join(terms) + ")"


def by_group(group: str, exprs: Sequence[str]) -> str:
    cases = " ".join(f"WHEN {group} = {g} THEN {e}" for g, e in enumerate(exprs))
    return f"(CASE {cases} END)"


def sigmoid(m: str) -> str:
    return f"(1.0D / (1.0D + exp(-({m}))))"


def loss_value(loss: str, m: str, y: str) -> str:
    if loss == "squared":
        return f"(({m} - {y}) * ({m} - {y}) / 2.0D)"
    if loss == "logistic":
        return f"(greatest({m}, 0.0D) - {y} * {m} + log1p(exp(-abs({m}))))"
    if loss == "hinge":
        return f"greatest(0.0D, 1.0D - (2.0D * {y} - 1.0D) * {m})"
    raise ValueError(f"unknown loss {loss!r}")


def loss_derivative(loss: str, m: str, y: str) -> str:
    if loss == "squared":
        return f"({m} - {y})"
    if loss == "logistic":
        return f"({sigmoid(m)} - {y})"
    if loss == "hinge":
        s = f"(2.0D * {y} - 1.0D)"
        return f"(CASE WHEN {s} * {m} < 1.0D THEN -{s} ELSE 0.0D END)"
    raise ValueError(f"unknown loss {loss!r}")


def squared_distance(col: str, center: Sequence[float]) -> str:
    return "(" + " + ".join(f"({col}[{j}] - {num(c)}) * ({col}[{j}] - {num(c)})" for j, c in enumerate(center)) + ")"
