"""The sales star schema: the fact table and dimensions that all sales reports take as input."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.catalog.views import (
    category_names,
    listings_with_store_and_category,
    store_names,
)
from stallbook.functions.dates import Period, month_start
from stallbook.functions.money import MONEY_TOTAL, sale_amount
from stallbook.mart.pending import read_current_products
from stallbook.mart.tables import DIM_CATEGORY, DIM_STORE, FACT_SALES
from stallbook.operators.joins import sum_amounts, lookup_with_preaggregation
from stallbook.sources.exports import Exports
from stallbook.sources.warehouse import Snapshot, Warehouse

_MEASURES = ("sales", "units", "revenue", "price_total")


@dataclass(frozen=True)
class SalesStar:
    """Star schema of the sales in the mart's years whose product, store and category all exist.

    Facts read from a stored mart contain all dimension keys. Facts read from the exports use source
    ids in place of surrogate keys and join to stores and categories through ``products``. This lets
    ad hoc reports skip the mart load. Both sources produce the same results.
    """

    facts: DataFrame
    products: DataFrame
    stores: DataFrame
    categories: DataFrame

    @classmethod
    def open(
        cls, spark: SparkSession, source_dir: str, warehouse_dir: str | None, year: int
    ) -> "SalesStar":
        """Read a year's sales from the mart, or from the exports if ``warehouse_dir`` is None."""
        if warehouse_dir is None:
            return cls.from_exports(Exports(spark, source_dir), year)
        return cls.from_mart(Warehouse(spark, warehouse_dir).snapshot()).during(
            Period.year(year)
        )

    @classmethod
    def from_mart(cls, mart: Snapshot) -> "SalesStar":
        return cls(
            mart.read(FACT_SALES),
            read_current_products(mart).select(
                "product_key", "product_id", "product_name", "price"
            ),
            mart.read(DIM_STORE).select("store_key", "store_id", "store_name"),
            mart.read(DIM_CATEGORY).select(
                "category_key", "category_id", "category_name"
            ),
        )

    @classmethod
    def from_exports(
        cls, exports: Exports, year: int, sales: DataFrame | None = None
    ) -> "SalesStar":
        """Build the star from the exported catalog and ``sales`` (default: the exported sales)."""
        sales = exports.sales if sales is None else sales
        stores = exports.stores
        categories = exports.categories
        facts = sales.filter(Period.year(year).covers("sale_date")).select(
            F.col("id").alias("transaction_id"),
            F.col("product_id").alias("product_key"),
            "quantity_sold",
            F.col("unit_price_at_sale").alias("unit_price"),
            sale_amount().alias("total_amount"),
            "sale_date",
            month_start("sale_date").alias("sale_month"),
            "basket_id",
        )
        products = listings_with_store_and_category(
            exports.products, stores, categories
        ).selectExpr(
            "product_id AS product_key",
            "store_id AS store_key",
            "category_id AS category_key",
            "product_id",
            "product_name",
            "price",
        )
        return cls(
            facts,
            products,
            store_names(stores).withColumn("store_key", F.col("store_id")),
            category_names(categories).withColumn("category_key", F.col("category_id")),
        )

    def during(self, period: Period) -> "SalesStar":
        """Filter the facts to ``period``, pruning month partitions when reading a stored mart."""
        month_filter = F.col("sale_month").between(
            period.first.replace(day=1), period.last
        )
        return replace(
            self, facts=self.facts.filter(period.covers("sale_date") & month_filter)
        )

    def with_column(self, name: str, expr: Column) -> "SalesStar":
        """Return a copy with a derived fact column that ``totals`` can group by."""
        return replace(self, facts=self.facts.withColumn(name, expr))

    def totals(self, *group_cols: str) -> DataFrame:
        """Aggregate the measures by ``group_cols``, which may be fact or dimension columns.

        ``sales`` counts fact rows; ``units``, ``revenue`` and ``price_total`` sum quantities,
        amounts and unit prices. Only the required dimensions are joined, and facts are always
        pre-aggregated before joining a dimension that is too large to broadcast.
        """
        joins = self._joins_for(group_cols)
        df = self.facts.withColumns(
            {
                "sales": F.lit(1),
                "units": F.col("quantity_sold"),
                "revenue": F.col("total_amount"),
                "price_total": F.col("unit_price"),
            }
        )
        required_cols = {*group_cols, *joins, *_MEASURES}
        for join_key, dimension in joins.items():
            df = df.select([column for column in df.columns if column in required_cols])
            df = lookup_with_preaggregation(df, dimension, join_key, _MEASURES)
            required_cols -= {join_key} - {*group_cols}
        return sum_amounts(df.select(*group_cols, *_MEASURES), _MEASURES).withColumns(
            {name: F.col(name).cast(MONEY_TOTAL) for name in ("revenue", "price_total")}
        )

    def _joins_for(self, columns: tuple[str, ...]) -> dict[str, DataFrame]:
        """Map join keys to the dimension projections that provide ``columns``, in join order."""

        def filter_requested(*attributes: str) -> list[str]:
            return [name for name in attributes if name in columns]

        joins = {}
        if store_cols := filter_requested("store_id", "store_name"):
            joins["store_key"] = self.stores.select("store_key", *store_cols)
        if category_cols := filter_requested("category_id", "category_name"):
            joins["category_key"] = self.categories.select(
                "category_key", *category_cols
            )

        product_cols = filter_requested("product_id", "product_name", "price")
        if "store_key" not in self.facts.columns:
            # Exported sales always join to products, to get the other keys and drop unmatched rows.
            keys = [
                key
                for key in ("store_key", "category_key")
                if key in (*joins, *columns)
            ]
            return {
                "product_key": self.products.select("product_key", *product_cols, *keys)
            } | joins
        if product_cols:
            joins["product_key"] = self.products.select("product_key", *product_cols)
        return joins
