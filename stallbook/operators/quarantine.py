"""Quarantine rejected rows with their reject reason, so a load neither fails nor loses them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.operators.merge import append_new_rows
from stallbook.sources.warehouse import WarehouseTransaction

REJECT_REASON = "reason"


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows with a null ``REJECT_REASON``, dropping that column."""
    return validated_df.filter(F.col(REJECT_REASON).isNull()).drop(REJECT_REASON)


def quarantine(
    txn: WarehouseTransaction, table_name: str, validated_df: DataFrame, key: str
) -> None:
    """Append rows with a ``REJECT_REASON`` to ``table_name``, once per ``key`` across all runs."""
    append_new_rows(
        txn, table_name, validated_df.dropna(subset=REJECT_REASON).distinct(), key
    )
