"""Small building blocks for column expressions."""

import json
import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    expr,
    from_json,
    lit,
    pmod,
    transform,
    xxhash64,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal from a single JSON string, avoiding a Py4J call per element."""
    return from_json(lit(json.dumps(value)), data_type)


def sql_string(value: str) -> str:
    """Return a SQL string literal with everything except ASCII letters and digits escaped."""
    return (
        "'"
        + re.sub("[^A-Za-z0-9]", lambda match: f"\\U{ord(match[0]):08X}", value)
        + "'"
    )


def bind(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row however often `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def seeded_hash(seed: int, *columns: ColumnOrName) -> Column:
    """Return a uniform 64-bit hash of the seed and columns, deterministic across task retries."""
    return xxhash64(lit(seed), *columns)


def seeded_choice(
    num_choices: int | Column, seed: int, *columns: ColumnOrName
) -> Column:
    """Return a deterministic, uniformly distributed integer from 0 to `num_choices` - 1."""
    return pmod(seeded_hash(seed, *columns), lit(num_choices)).cast("int")


def arg_max(values: ColumnOrName) -> Column:
    """Return the zero-based index of an array's maximum, taking the first on ties."""
    return (array_position(values, array_max(values)) - 1).cast("int")


def elementwise_sum(column_name: str, length: int) -> Column:
    """Aggregate numeric arrays of the given `length` into their element-wise sum."""
    return expr(
        "array(" + ", ".join(f"sum(`{column_name}`[{i}])" for i in range(length)) + ")"
    )
