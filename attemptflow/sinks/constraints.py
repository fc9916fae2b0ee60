"""Checks a table write must pass before anything is written.

Parquet tables enforce no primary key, so a write is checked first: a NULL or
repeated key, text longer than its declared VARCHAR length, or a number that
does not fit its declared integer type rejects the whole write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


class ConstraintError(ValueError):
    """A write was rejected; ``violations`` lists (kind, column, count) entries."""

    def __init__(self, table: str, violations: list[tuple]):
        self.table = table
        self.violations = violations
        super().__init__(f"{table}: write rejected: {violations}")


def key_text(key: list[str]) -> F.Column:
    if len(key) == 1:
        return F.col(key[0]).cast("string")
    return F.to_json(F.struct(*key))


def violations(rows: DataFrame, key: list[str], schema: T.StructType) -> DataFrame:
    """The distinct ways in which rows break the declared constraints.

    Columns: kind ('null_key', 'duplicate_key', 'too_long', 'overflow'),
    column, value. ``rows`` carries the declared column names; its values may
    still be of wider types (overflow is checked before the cast). Every row
    lists its own violations and its key, so that the rows are read once.
    """
    def entry(kind: str, column: str, value: F.Column) -> F.Column:
        return F.struct(F.lit(kind).alias("kind"), F.lit(column).alias("column"),
                        value.cast("string").alias("value"))

    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    names = ",".join(key)
    entries = [F.when(any_null, entry("null_key", names, F.lit(None)))
               .otherwise(entry("duplicate_key", names, key_text(key)))]
    for field in schema.fields:
        if field.name not in rows.columns:
            continue
        c = F.col(field.name)
        if isinstance(field.dataType, (T.VarcharType, T.CharType)):
            bad = F.length(c.cast("string")) > F.lit(field.dataType.length)
            entries.append(F.when(bad, entry("too_long", field.name, c)))
        elif isinstance(field.dataType, INTEGRAL):
            bad = c.isNotNull() & c.try_cast(field.dataType).isNull()
            entries.append(F.when(bad, entry("overflow", field.name, c)))
    return (rows.select(F.explode(F.array_compact(F.array(*entries))).alias("v")).select("v.*")
            .groupBy("kind", "column", "value").agg(F.count(F.lit(1)).alias("n"))
            .where((F.col("kind") != "duplicate_key") | (F.col("n") > 1)).drop("n"))


def enforce(rows: DataFrame, table: str, key: list[str], schema: T.StructType,
            fixed: dict | None = None) -> None:
    """Raise ``ConstraintError`` when any row breaks a constraint.

    ``fixed`` maps columns to the one value every row must carry (the
    snapshot date a write replaces), so a query stamping another date cannot
    overwrite a different snapshot.

    One aggregation pass: rows are grouped by key (the partial aggregate
    keeps the exchange small), each group carrying its row count and whether
    any of its rows has over-long text or an overflowing number; a final
    global aggregate folds the groups into one row of counts.
    """
    flags = []
    for field in schema.fields:
        if field.name not in rows.columns:
            continue
        c = F.col(field.name)
        if isinstance(field.dataType, (T.VarcharType, T.CharType)):
            flags.append((f"too_long:{field.name}",
                          F.length(c.cast("string")) > F.lit(field.dataType.length)))
        elif isinstance(field.dataType, INTEGRAL):
            flags.append((f"overflow:{field.name}",
                          c.isNotNull() & c.try_cast(field.dataType).isNull()))
    for column, value in (fixed or {}).items():
        flags.append((f"wrong_value:{column}", ~F.col(column).eqNullSafe(F.lit(value))))
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | F.col(k).isNull()
    groups = rows.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.max(F.coalesce(flag, F.lit(False))).alias(f"_f{i}") for i, (_, flag) in enumerate(flags)])
    summary = groups.agg(
        F.sum(F.when(any_null, F.col("_n")).otherwise(F.lit(0))).alias("null_key"),
        F.count(F.when(~any_null & (F.col("_n") > 1), F.lit(1))).alias("duplicate_key"),
        *[F.max(F.col(f"_f{i}")).alias(f"_f{i}") for i in range(len(flags))]).first()
    found = []
    if summary["null_key"]:
        found.append(("null_key", ",".join(key), summary["null_key"]))
    if summary["duplicate_key"]:
        found.append(("duplicate_key", ",".join(key), summary["duplicate_key"]))
    for i, (name, _) in enumerate(flags):
        if summary[f"_f{i}"]:
            kind, column = name.split(":", 1)
            found.append((kind, column, None))
    if found:
        raise ConstraintError(table, found)
