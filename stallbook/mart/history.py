"""Load history: track when each row was inserted into the mart.

Surrogate keys increase monotonically, so each load's run time and high-water marks determine every
row's load time without a timestamp column on the fact table. Rows inserted by a job with no run
time are attributed to the next load that has one.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallbook.functions.dates import timestamp_ntz_literal
from stallbook.mart.tables import DIM_CUSTOMER, FACT_SALES, MART_TABLES
from stallbook.operators.joins import union_all
from stallbook.operators.keys import LAST_KEY
from stallbook.sources.schema import Field, Table
from stallbook.sources.warehouse import WarehouseTransaction, Snapshot

MART_LOADS = Table(
    "mart_loads",
    (
        Field("table_name", "string"),
        Field("last_key", "bigint"),
        Field("run_time", "timestamp_ntz"),
    ),
)


def record_load(
    change: WarehouseTransaction, run_time: datetime, afresh: bool = False
) -> None:
    """Record the high-water mark of each table that has new rows.

    Set ``afresh`` after a full rebuild to reset the load history.
    """
    dimensions = [
        t for t in (*MART_TABLES, DIM_CUSTOMER) if t in change and t != FACT_SALES
    ]
    fact_cols = [F.lit(FACT_SALES.name), F.lit(change.note(FACT_SALES, LAST_KEY))]
    last_keys = [
        change.read(table).agg(F.lit(table.name), F.max(table.key))
        for table in dimensions
    ]
    last_keys.append(change.spark.range(1, numPartitions=1).select(fact_cols))
    high_water_marks = union_all(df.toDF("table_name", "last_key") for df in last_keys)
    if afresh:
        change.drop(MART_LOADS)
    if MART_LOADS in change:
        high_water_marks = high_water_marks.join(
            change.read(MART_LOADS), high_water_marks.columns, "left_anti"
        )
    load_records = high_water_marks.dropna().withColumn(
        "run_time", timestamp_ntz_literal(run_time)
    )
    change.append(MART_LOADS, load_records.coalesce(1))


def load_time_column(mart: Snapshot, table: Table) -> Column:
    """Build an expression for each row's load time. Collects one row per load to the driver."""
    loads = mart.read(MART_LOADS).filter(F.col("table_name") == table.name).dropna()
    high_water_marks = sorted(
        loads.groupBy("last_key").agg(F.min("run_time")).collect()
    )
    cases = (
        F.when(F.col(table.key) <= last_key, timestamp_ntz_literal(run_time))
        for last_key, run_time in high_water_marks
    )
    return F.coalesce(*cases, F.lit(None).cast("timestamp_ntz"))
