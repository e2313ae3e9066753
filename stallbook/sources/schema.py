"""Table schema definitions: columns, types, defaults and constraints.

Parquet enforces none of this. ``operators.constraints`` turns a definition into Spark checks.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class ForeignKey:
    """The table and column that a field references. ``cascade`` means ON DELETE CASCADE."""

    table: str
    column: str
    cascade: bool = False


@dataclass(frozen=True)
class Field:
    """A column definition. Null satisfies every constraint except ``required``.

    ``max_length`` counts code points, and ``magnitude_below`` bounds the absolute value.
    A default applies when an insert omits the column, not when it supplies an explicit null.
    """

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    magnitude_below: int | None = None
    minimum: int | None = None
    allowed: tuple[str, ...] = ()
    refers_to: ForeignKey | None = None
    default: str | int | bool | None = None
    defaults_to_run_time: bool = False


@dataclass(frozen=True)
class Table:
    """A table definition. ``unique`` lists the column sets that have a unique constraint."""

    name: str
    fields: tuple[Field, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    partition_by: str | None = None

    @classmethod
    def like(cls, name: str, df: DataFrame) -> "Table":
        """Create a table definition with the schema of ``df`` and no constraints."""
        return cls(name, tuple(Field(column, dtype) for column, dtype in df.dtypes))

    @property
    def key(self) -> str:
        """The first column, used to identify rows in checks and logs."""
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def types(self) -> dict[str, str]:
        return {field.name: field.type for field in self.fields}

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    def __getitem__(self, column: str) -> Field:
        return {field.name: field for field in self.fields}[column]

    def named(self, name: str) -> "Table":
        return replace(self, name=name)

    def with_fields(self, *fields: Field) -> "Table":
        return replace(self, fields=self.fields + fields)

    def typed(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from ``df`` in declared order, cast to the declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{field.name}` AS {field.type}) AS `{field.name}`"
                for field in self.fields
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        empty_df = spark.range(0).selectExpr(
            *(f"NULL AS `{column}`" for column in self.columns)
        )
        return self.typed(empty_df).limit(0)
