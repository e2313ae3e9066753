"""Clustered copies of products and inventory for lookups by store, category and product."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.money import money_sum
from stallbook.operators.layout import cluster_by_range
from stallbook.session import run_concurrently
from stallbook.sources.exports import Exports
from stallbook.sources.schema import Table
from stallbook.sources.tables import INVENTORY, PRODUCTS
from stallbook.sources.warehouse import WarehouseTransaction, Snapshot, Warehouse


@dataclass(frozen=True)
class Layout:
    """A copy of ``source``, optionally limited to ``columns``, sorted by ``order``, nulls last."""

    name: str
    source: Table
    order: tuple[str, ...]
    measure: str
    descending: tuple[str, ...] = ()
    columns: tuple[str, ...] = ()

    def write(self, txn: WarehouseTransaction, df: DataFrame) -> None:
        order = [
            (
                F.desc_nulls_last(column)
                if column in self.descending
                else F.asc_nulls_last(column)
            )
            for column in self.order
        ]
        fields = tuple(
            self.source[column] for column in self.columns or self.source.columns
        )
        txn.replace(
            Table(self.name, fields), cluster_by_range(df, order, self.source.key)
        )

    def find(self, snapshot: Snapshot, lookup_id: int) -> DataFrame:
        """Return the rows for ``lookup_id``, skipping files whose key range excludes it."""
        return snapshot.read(self.name).filter(F.col(self.order[0]) == lookup_id)

    def totals(self, snapshot: Snapshot) -> DataFrame:
        """Return the row count and the sum of ``measure`` for each lookup id."""
        return (
            snapshot.read(self.name)
            .groupBy(
                F.lit(self.name).alias("layout"),
                F.col(self.order[0]).alias("lookup_id"),
            )
            .agg(
                F.count("*").alias("row_count"), money_sum(self.measure).alias("total")
            )
        )


PRODUCTS_BY_STORE = Layout(
    "products_by_store",
    PRODUCTS,
    ("store_id", "price", "status"),
    "price",
    descending=("price",),
)
PRODUCTS_BY_CATEGORY = Layout(
    "products_by_category", PRODUCTS, ("category_id", "store_id"), "price"
)
INVENTORY_BY_PRODUCT = Layout(
    "inventory_by_product",
    INVENTORY,
    ("product_id",),
    "quantity",
    columns=("product_id", "quantity", "last_updated"),
)
LAYOUTS = (PRODUCTS_BY_STORE, PRODUCTS_BY_CATEGORY, INVENTORY_BY_PRODUCT)


def write_layouts(warehouse: Warehouse, exports: Exports) -> None:
    with warehouse.change() as txn:
        run_concurrently(
            txn.spark,
            *(
                partial(layout.write, txn, exports.read(layout.source))
                for layout in LAYOUTS
            ),
        )
