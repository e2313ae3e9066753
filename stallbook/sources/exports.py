"""Reader for exported tables, each a Parquet file or folder named ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.sources import tables
from stallbook.sources.files import Folder
from stallbook.sources.schema import Table

_TABLES_BY_NAME = {table.name: table for table in tables.EXPORTED_TABLES}


@dataclass(frozen=True)
class Exports:
    """Reads exports with their declared schemas to avoid a schema inference job."""

    spark: SparkSession
    folder: str

    def read(self, table: Table | str) -> DataFrame:
        table = _TABLES_BY_NAME[table] if isinstance(table, str) else table
        return self.spark.read.schema(table.ddl).parquet(
            f"{self.folder}/{table.name}.parquet"
        )

    def present(self) -> list[Table]:
        """Return the declared tables that have an export in this folder."""
        folder = Folder(self.spark, self.folder)
        return [
            table
            for name, table in _TABLES_BY_NAME.items()
            if folder.exists(f"{name}.parquet")
        ]

    def edition(self, *source_tables: Table) -> int | None:
        """Hash the tables' file metadata for change detection; return None if none is exported."""
        folder = Folder(self.spark, self.folder)
        names = (f"{table.name}.parquet" for table in source_tables)
        paths = [f"{self.folder}/{name}" for name in names if folder.exists(name)]
        if not paths:
            return None
        files = self.spark.read.load(paths, "binaryFile", recursiveFileLookup="true")
        return files.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]

    def stream(self, table: Table, files_per_batch: int) -> DataFrame:
        """Read the table as a stream that processes each file once."""
        # The file stream source rejects a single file's path, but accepts a glob matching it.
        pattern = f"{self.folder}/{{{table.name}.parquet}}"
        reader = self.spark.readStream.schema(table.ddl)
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)

    @property
    def stores(self) -> DataFrame:
        return self.read(tables.STORES)

    @property
    def categories(self) -> DataFrame:
        return self.read(tables.CATEGORIES)

    @property
    def products(self) -> DataFrame:
        return self.read(tables.PRODUCTS)

    @property
    def inventory(self) -> DataFrame:
        return self.read(tables.INVENTORY)

    @property
    def staging(self) -> DataFrame:
        return self.read(tables.STAGING)

    @property
    def sales(self) -> DataFrame:
        return self.read(tables.SALES)

    @property
    def customers(self) -> DataFrame:
        return self.read(tables.CUSTOMERS)

    @property
    def sales_feed(self) -> DataFrame:
        return self.read(tables.SALES_FEED)

    @property
    def product_feed(self) -> DataFrame:
        return self.read(tables.PRODUCT_FEED)

    @property
    def catalog_edits(self) -> DataFrame:
        return self.read(tables.CATALOG_EDITS)

    @property
    def customer_feed(self) -> DataFrame:
        return self.read(tables.CUSTOMER_FEED)

    @property
    def index_usage(self) -> DataFrame:
        return self.read(tables.INDEX_USAGE)

    @property
    def session_activity(self) -> DataFrame:
        return self.read(tables.SESSION_ACTIVITY)
