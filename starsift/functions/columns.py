"""Helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal, sending all values to the JVM at once; ``lit`` would make one call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`{}`".format(name.replace("`", "``"))


def sql_in(operand: str, values: Iterable[str]) -> str:
    """Build the SQL predicate ``operand IN (values)``, which Spark optimizes to a hash lookup.

    ``isin`` would make several JVM calls per value. Values are hex-encoded, so they need no escaping.
    """
    literals = ", ".join(
        f"string(X'{value.encode().hex()}')" for value in sorted(set(values))
    )
    return f"{operand} IN ({literals})" if literals else "false"
