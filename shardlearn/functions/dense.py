"""Dense algebra on fixed-width ``array<double>`` columns, kept inside codegen.

Weights of dense models are small (one value per feature), so they enter
expressions as literals; the per-row work is element access, multiply and add.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def element(col: str | Column, j: int) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.getItem(j)


def dot(col: str | Column, weights: Sequence[float], bias: float = 0.0) -> Column:
    """bias + sum_j weights[j] * col[j]."""
    expr = F.lit(float(bias))
    for j, w in enumerate(weights):
        if w != 0.0:
            expr = expr + element(col, j) * F.lit(float(w))
    return expr


def by_group(group: Column, exprs: Sequence[Column]) -> Column:
    """exprs[g] for the row's group g (0-based)."""
    out = None
    for g, e in enumerate(exprs):
        out = F.when(group == g, e) if out is None else out.when(group == g, e)
    return out


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def gram_aggregates(col: str, width: int, target: str | None = None, weight: str | None = None,
                    prefix: str = "") -> list[Column]:
    """Sums of x_i*x_j (i <= j), x_i*t and t*t over rows, with x_{-1} = 1 (the intercept).

    These sufficient statistics have (width+1)(width+2)/2 + width + 2 entries,
    whatever the number of rows, so an exact least-squares or Newton step needs
    one aggregation pass. ``weight`` is an optional SQL expression weighting each row.
    """
    def x(i):
        return "1.0D" if i < 0 else f"{col}[{i}]"

    wt = f"({weight})" if weight else "1.0D"
    sums = [f"sum({wt}) AS {prefix}n"]
    idx = list(range(-1, width))
    for a_pos, i in enumerate(idx):
        for j in idx[a_pos:]:
            sums.append(f"sum({wt} * {x(i)} * {x(j)}) AS `{prefix}xx_{i}_{j}`")
    if target is not None:
        for i in idx:
            sums.append(f"sum({wt} * {x(i)} * {target}) AS `{prefix}xt_{i}`")
        sums.append(f"sum({wt} * {target} * {target}) AS {prefix}tt")
    return [F.expr(s) for s in sums]


def gram_from_row(row, width: int, prefix: str = ""):
    """(n, G, c, tt) as numpy arrays from a row of ``gram_aggregates``; index 0 is the intercept."""
    import numpy as np

    d = width + 1
    g = np.zeros((d, d))
    idx = list(range(-1, width))
    for a_pos, i in enumerate(idx):
        for j in idx[a_pos:]:
            v = row[f"{prefix}xx_{i}_{j}"] or 0.0
            g[i + 1, j + 1] = g[j + 1, i + 1] = v
    c = np.array([(row[f"{prefix}xt_{i}"] or 0.0) if f"{prefix}xt_{i}" in row.asDict() else 0.0 for i in idx])
    tt = row.asDict().get(f"{prefix}tt") or 0.0
    return float(row[f"{prefix}n"] or 0.0), g, c, tt
