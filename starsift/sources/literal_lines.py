"""Parse records stored as Python dict literals, one per line. Lines are parsed and validated, never executed.

Spark's JSON reader is unsuitable: it rejects ``None``, ``u'..'`` and tuples, and corrupts ``\\xNN`` escapes.
"""

import ast
import json
import math
import re
import sys
import warnings

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pandas_udf, try_validate_utf8, when
from pyspark.sql.types import StringType, StructType

from starsift.sources.json_lines import typed_fields

# Pickle these functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Text allowed outside string literals on the fast path. Python's parser rejects more than 200 levels of nesting.
_ONLY_NUMBERS_AND_BRACKETS = re.compile(r"(?:[\[{][-0-9.,: \]}]*){1,200}")


def literal_to_json(line: str) -> str | None:
    """Convert a dict literal to strict JSON. Return ``None`` if the line is not a JSON-compatible dict."""
    try:
        record = _try_parse_as_json(line) or _eval_literal_node(
            ast.parse(line.lstrip(" \t"), mode="eval").body
        )
        return json.dumps(record) if isinstance(record, dict) else None
    except (SyntaxError, ValueError, MemoryError, RecursionError):
        return None


def _try_parse_as_json(line: str) -> object:
    """Fast path: parse a line that differs from JSON only in its quotes. Return ``None`` for any other line."""
    if (
        '"' in line
        or "\\" in line
        or not _ONLY_NUMBERS_AND_BRACKETS.fullmatch("".join(line.split("'")[::2]))
    ):
        return None
    try:
        return json.loads(
            line.replace("'", '"'),
            parse_float=lambda text: _eval_literal_node(ast.Constant(float(text))),
        )
    except ValueError:
        return None


def _eval_literal_node(node: ast.AST | None) -> object:
    match node:
        case ast.Constant(value=str() | int() | None as value):
            return value
        case ast.Constant(value=float() as value) if math.isfinite(value):
            return value
        case ast.List(elts=items) | ast.Tuple(elts=items):
            return [_eval_literal_node(item) for item in items]
        case ast.Dict(keys=keys, values=values):
            parsed_keys = [_eval_literal_node(key) for key in keys]
            if all(isinstance(parsed_key, str) for parsed_key in parsed_keys):
                return dict(zip(parsed_keys, map(_eval_literal_node, values)))
        case ast.UnaryOp(
            op=ast.USub() | ast.UAdd(), operand=ast.Constant(value=value)
        ) if type(value) in (int, float):
            return _eval_literal_node(node.operand) * (
                -1 if isinstance(node.op, ast.USub) else 1
            )
    raise ValueError("not plain data")


def _convert_batch(lines: pd.Series) -> pd.Series:
    with warnings.catch_warnings():
        # An unknown escape such as \d is valid and keeps its backslash, but triggers a parser warning.
        warnings.simplefilter("ignore")
        return lines.map(literal_to_json, na_action="ignore")


def with_json_record(lines: DataFrame) -> DataFrame:
    """Add a ``record`` column with ``line`` as strict JSON, or null if the line is rejected or is invalid UTF-8."""
    return lines.withColumn(
        "record", pandas_udf(_convert_batch, StringType())(try_validate_utf8("line"))
    )


def parse_literal_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each line into a row of ``schema``. Rejected lines have null fields and their raw text in ``error``."""
    error = when(col("record").isNull(), col("line")).alias("error")
    return typed_fields(with_json_record(lines), "record", schema).select(
        *schema.names, error
    )
