"""Ordered rules and right-closed bands as chained CASE expressions."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def rule_column(rules: Sequence[tuple[Column, Any]], default: Any = None) -> Column:
    """First matching rule wins: ``[(predicate, value), ...]`` then ``default``.

    A predicate that evaluates to null does not match, as in a SQL CASE.
    """
    expr = None
    for predicate, value in rules:
        value = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(predicate, value) if expr is None else expr.when(predicate, value)
    if expr is None:
        return F.lit(default)
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))


def band(c: Column | str, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Right-closed bins: ``labels[i]`` when ``c <= edges[i]`` (first match); the last label, when
    there is one more label than edges, takes everything above. Null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    rules = [(c <= F.lit(edge), label) for edge, label in zip(edges, labels)]
    default = labels[len(edges)] if len(labels) > len(edges) else None
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(rule_column(rules, default))
