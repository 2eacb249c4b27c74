"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Lambda bodies run once per element, so an array they index must be a bound
    variable, not an expression that would be computed again each time.
    """
    return F.transform(F.array(value), body)[0]


def text_of(docs: DataFrame, column: str = "text") -> Column:
    """The whole text; NULL is empty."""
    return F.coalesce(docs[column], F.lit(""))


def replacing(docs: DataFrame, *added: str) -> DataFrame:
    """``docs`` without columns that results named ``added`` would clash with."""
    return docs.drop(*added)


def unused(docs: DataFrame, *names: str) -> list[str]:
    """``names``, each with underscores in front until ``docs`` has no such column."""
    taken, out = {c.lower() for c in docs.columns}, []
    for name in names:
        while name.lower() in taken:
            name = "_" + name
        out.append(name)
    return out
