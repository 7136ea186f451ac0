"""Columns of a caller that have the names of columns that an operator adds."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def keeping_own(docs: DataFrame, added: list[str], choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``choose`` takes, with the columns of ``docs``, also where it adds columns of the same names."""
    hidden = {name: f"_own_{name}" for name in added if name in docs.columns}
    chosen = choose(docs.withColumnsRenamed(hidden)).drop(*added)
    return chosen.withColumnsRenamed({own: name for name, own in hidden.items()}).select(docs.columns)
