"""Count the rows of several tables in one query."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.operators.constraints import TableReader
from stallbook.operators.joins import union_all


def count_table_rows(read: TableReader, table_names: Iterable[str]) -> DataFrame:
    """Return one ``(table_name, row_count)`` per table, with 0 for an empty table."""
    return union_all(
        read(name).agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name in table_names
    )
