"""Literals for large integer lists, sent to Spark in a single call instead of one per element."""

import json
from collections.abc import Collection, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_array(values: Iterable[int]) -> Column:
    return F.from_json(F.lit(json.dumps(list(values))), "array<bigint>")


def is_in(column: str, values: Collection[int]) -> Column:
    if not values:
        return F.lit(False)
    return F.expr(f"`{column}` IN ({', '.join(f'{value:d}L' for value in values)})")
