"""Validate a table's declared row-level, unique key and foreign key constraints with Spark."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from enum import StrEnum
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.operators.joins import lookup, union_all
from stallbook.operators.sizing import fits_broadcast
from stallbook.sources.schema import Field, Table
from stallbook.sources.scratch import pinned

TableReader = Callable[[str], DataFrame]


class ViolationType(StrEnum):
    MISSING = "missing"
    TOO_LARGE = "too_large"
    TOO_LOW = "too_low"
    NOT_ALLOWED = "not_allowed"
    DUPLICATE = "duplicate"
    UNKNOWN = "unknown"


class ConstraintViolation(ValueError):
    """Raised when rows violate table rules. ``broken`` lists them as ``<problem>:<column>``."""

    def __init__(self, table: Table, violated_rules: Sequence[str]):
        super().__init__(
            f"rows of {table.name} break its rules: {', '.join(violated_rules)}"
        )
        self.broken = list(violated_rules)


@dataclass(frozen=True)
class Rule:
    """A row-level rule, violated where ``is_broken`` is true. A null result passes."""

    problem: ViolationType
    column: str
    is_broken: Column

    @property
    def name(self) -> str:
        return rule_name(self.problem, self.column)

    def only_where(self, condition: Column) -> "Rule":
        return replace(self, is_broken=condition & self.is_broken)


def rule_name(violation_type: ViolationType, *columns: str) -> str:
    return f"{violation_type}:{'+'.join(columns)}"


def build_row_rules(
    fields: Iterable[Field], *violation_types: ViolationType
) -> list[Rule]:
    """Build the fields' row-level rules, optionally limited to the given violation types."""
    all_rules = (rule for field in fields for rule in _iter_field_rules(field))
    return [
        rule
        for rule in all_rules
        if not violation_types or rule.problem in violation_types
    ]


def violates_any_rule(rules: Iterable[Rule]) -> Column:
    """Return a predicate for rows that violate any rule, suitable for Parquet filter pushdown."""
    return reduce(or_, (rule.is_broken for rule in rules), F.lit(False))


def first_violated_rule(rules: Iterable[Rule]) -> Column:
    """Return the name of the first rule each row violates, or null if it passes them all."""
    rule_names = [F.when(rule.is_broken, rule.name) for rule in rules]
    return F.coalesce(*rule_names, F.lit(None).cast("string"))


def find_row_violations(
    rows: DataFrame, table: Table, rules: Sequence[Rule]
) -> DataFrame:
    """Return one ``(table_name, rule, row_key)`` per row and violated rule, in a single scan."""
    invalid_columns = F.array(*(F.when(rule.is_broken, rule.column) for rule in rules))
    violations_df = rows.filter(violates_any_rule(rules)).select(
        table.key, F.explode(invalid_columns).alias("rule")
    )
    return _to_violation_rows(
        violations_df.filter(F.col("rule").isNotNull()), table, F.col("rule")
    )


def find_foreign_key_violations(
    rows: DataFrame, table: Table, read: TableReader
) -> DataFrame:
    """Return one ``(table_name, rule, row_key)`` per non-null foreign key with no matching row.

    If the referenced table is large, the orphan keys are computed first. There are usually few
    enough to broadcast, which avoids shuffling the referencing rows.
    """

    def find_orphan_rows(field: Field) -> DataFrame:
        referencing_df = rows.select(table.key, field.name).dropna(subset=field.name)
        keys_df = _read_referenced_keys(field, read)
        how = "left_anti"
        if not fits_broadcast(keys_df):
            keys_df = pinned(_find_orphan_keys(rows, field, read))
            how = "left_semi"
        orphans_df = lookup(
            referencing_df, keys_df, field.name, how, spread_by=table.key
        )
        return _to_violation_rows(orphans_df, table, F.lit(field.name))

    return union_all(
        find_orphan_rows(field) for field in table.fields if field.refers_to
    )


def find_duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count in ``holders``. Keys with nulls are ignored."""
    key_counts_df = (
        rows.dropna(subset=list(key)).groupBy(*key).agg(F.count("*").alias("holders"))
    )
    return key_counts_df.filter(F.col("holders") > 1)


def find_violated_rules(
    rows: DataFrame, table: Table, read: TableReader | None = None
) -> list[str]:
    """Return the names of the rules that any row violates. ``read`` loads referenced tables.

    Row-level rules, foreign keys and integer unique keys share one scan. Every other unique key
    needs its own scan, which shuffles only hashes. The actual key values are compared only if a
    duplicate hash is found.
    """
    violation_dfs = [_find_violations_single_scan(rows, table, read)]
    hashed_keys = {
        rule_name(ViolationType.DUPLICATE, *key): key
        for key in table.unique
        if not _is_integer_key(table, key)
    }
    for name, key in hashed_keys.items():
        hashes_df = rows.dropna(subset=list(key)).select(F.xxhash64(*key).alias("hash"))
        violation_dfs.append(
            find_duplicate_keys(hashes_df, ["hash"]).select(F.lit(name).alias("rule"))
        )
    return sorted(
        name
        for name in union_all(violation_dfs).agg(F.collect_set("rule")).first()[0]
        if name not in hashed_keys
        or not find_duplicate_keys(rows, hashed_keys[name]).isEmpty()
    )


def require_valid(
    rows: DataFrame, table: Table, read: TableReader | None = None
) -> None:
    """Raise ``ConstraintViolation`` if any row violates one of the table's rules."""
    if violated_rules := find_violated_rules(rows, table, read):
        raise ConstraintViolation(table, violated_rules)


def count_broken_rows(rows: DataFrame, table: Table, read: TableReader) -> int:
    """Count the rows that violate at least one rule. Only keys known to be invalid are joined."""
    violated_rules = find_violated_rules(rows, table, read)
    if not violated_rules:
        return 0
    invalid_key_dfs = [
        keys_df
        for name, keys_df in _iter_key_violations(rows, table, read)
        if name in violated_rules
    ]
    key_columns = sorted(
        {column for keys_df in invalid_key_dfs for column in keys_df.columns}
    )
    grouped_df = (
        rows.groupBy(
            violates_any_rule(build_row_rules(table.fields)).alias("_broken"),
            *key_columns,
        )
        .agg(F.count("*").alias("_rows"))
        .withColumn("_kind", F.xxhash64("_broken", *key_columns))
    )
    for keys_df in invalid_key_dfs:
        flagged_keys_df = keys_df.distinct().withColumn("_offends", F.lit(True))
        grouped_df = (
            lookup(
                grouped_df, flagged_keys_df, keys_df.columns, "left", spread_by="_kind"
            )
            .withColumn("_broken", F.col("_broken") | F.col("_offends"))
            .drop("_offends")
        )
    return grouped_df.filter("_broken").agg(F.sum("_rows")).first()[0]


def _iter_field_rules(field: Field) -> Iterator[Rule]:
    value = F.col(field.name)
    if field.required:
        yield Rule(ViolationType.MISSING, field.name, value.isNull())
    if field.max_length is not None:
        yield Rule(
            ViolationType.TOO_LARGE, field.name, F.length(value) > field.max_length
        )
    if field.magnitude_below is not None:
        yield Rule(
            ViolationType.TOO_LARGE, field.name, F.abs(value) >= field.magnitude_below
        )
    if field.minimum is not None:
        yield Rule(ViolationType.TOO_LOW, field.name, value < field.minimum)
    if field.allowed:
        yield Rule(ViolationType.NOT_ALLOWED, field.name, ~value.isin(*field.allowed))


def _iter_key_violations(
    rows: DataFrame, table: Table, read: TableReader | None
) -> Iterator[tuple[str, DataFrame]]:
    """Yield the rule name and violating key values for each unique key and foreign key."""
    for key in table.unique:
        yield rule_name(ViolationType.DUPLICATE, *key), find_duplicate_keys(
            rows, key
        ).select(*key)
    for field in table.fields:
        if field.refers_to:
            yield rule_name(ViolationType.UNKNOWN, field.name), _find_orphan_keys(
                rows, field, read
            )


def _find_orphan_keys(rows: DataFrame, field: Field, read: TableReader) -> DataFrame:
    """Return unmatched foreign key values, deduplicating first if the join needs a shuffle."""
    referenced_keys_df = _read_referenced_keys(field, read)
    foreign_keys_df = rows.select(field.name).dropna()
    if not fits_broadcast(referenced_keys_df):
        foreign_keys_df = foreign_keys_df.distinct()
    return foreign_keys_df.join(referenced_keys_df, field.name, "left_anti")


def _is_integer_key(table: Table, key: Sequence[str]) -> bool:
    return [table[column].type for column in key] == ["bigint"]


def _find_violations_single_scan(
    rows: DataFrame, table: Table, read: TableReader | None
) -> DataFrame:
    """Return a ``rule`` row for each detected row-level, foreign key or integer key violation.

    Each check encodes its values in 64-bit bitmap words, so dense values such as keys shrink to
    one bit each before the shuffle. A word with more rows than set bits contains a duplicate key.
    A foreign key is an orphan if its bit is not set by the referenced keys. Row-level rules set a
    bit only for violating rows.
    """
    integer_keys = [key[0] for key in table.unique if _is_integer_key(table, key)]
    foreign_keys = [field for field in table.fields if field.refers_to]
    key_checks = [
        *(
            (rule_name(ViolationType.DUPLICATE, key), F.col(key))
            for key in integer_keys
        ),
        *(
            (rule_name(ViolationType.UNKNOWN, field.name), F.col(field.name))
            for field in foreign_keys
        ),
    ]
    violated_rule_index = F.lit(None)
    if rules := build_row_rules(table.fields):
        violated_rule_index = F.coalesce(
            *(F.when(r.is_broken, len(key_checks) + i) for i, r in enumerate(rules))
        )
    rule_names = [name for name, _ in key_checks] + [rule.name for rule in rules]

    def encode_bit(
        check_index: Column, value: Column, is_referenced: bool = False
    ) -> list[Column]:
        bit_offset = value.bitwiseAND(63).cast("int")
        mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_offset)
        null_mask = F.lit(None).cast("bigint")
        used_mask, known_mask = (
            (null_mask, mask) if is_referenced else (mask, null_mask)
        )
        return [
            check_index.cast("int"),
            F.shiftright(value.cast("bigint"), 6),
            used_mask,
            known_mask,
        ]

    key_exprs = [
        expr
        for i, (_, value) in enumerate(key_checks)
        for expr in encode_bit(F.lit(i), value)
    ]
    bitmap_dfs = [
        rows.select(
            F.stack(
                F.lit(len(key_checks) + 1),
                *key_exprs,
                *encode_bit(violated_rule_index, F.lit(0)),
            )
        )
    ]
    for i, field in enumerate(foreign_keys, start=len(integer_keys)):
        bitmap_dfs.append(
            _read_referenced_keys(field, read).select(
                encode_bit(F.lit(i), F.col(field.name), True)
            )
        )

    has_duplicates = F.count("used") > F.bit_count(F.bit_or("used"))
    has_unmatched_bits = (
        F.bit_or("used").bitwiseAND(F.bitwise_not(F.zeroifnull(F.bit_or("known")))) != 0
    )
    return (
        union_all(df.toDF("check", "word", "used", "known") for df in bitmap_dfs)
        .filter(F.col("check").isNotNull())
        .groupBy("check", "word")
        .agg(
            F.when(F.col("check") < len(integer_keys), has_duplicates)
            .otherwise(has_unmatched_bits)
            .alias("is_broken")
        )
        .filter("is_broken")
        .select(F.get(F.lit(rule_names).cast("array<string>"), "check").alias("rule"))
    )


def _read_referenced_keys(field: Field, read: TableReader) -> DataFrame:
    return read(field.refers_to.table).select(
        F.col(field.refers_to.column).alias(field.name)
    )


def _to_violation_rows(rows: DataFrame, table: Table, rule: Column) -> DataFrame:
    return rows.select(
        F.lit(table.name).alias("table_name"),
        rule.alias("rule"),
        F.col(table.key).alias("row_key"),
    )
