"""Data-quality rules: each returns offending rows, or one failure count per rule.

A rule passes when it finds nothing.  ``quality_report`` evaluates a list of
rules into one table ``(table_name, rule, column_names, failures)`` and reads
each table once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ("table_name", "rule", "column_names", "failures")


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows with a NULL in the column."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values that occur more than once, with their counts."""
    return df.where(F.col(col).isNotNull()).groupBy(col).count().where(F.col("count") > 1)


def check_unique_combination(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Key tuples that occur more than once (NULLs group together)."""
    return df.groupBy(*cols).count().where(F.col("count") > 1)


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key matches no parent row."""
    keys = parent.select(F.col(field).alias(col)).where(F.col(col).isNotNull()).distinct()
    return child.where(F.col(col).isNotNull()).join(keys, col, "left_anti")


@dataclass(frozen=True)
class Rule:
    table: str
    rule: str  # not_null, unique, unique_combination or relationship
    columns: tuple[str, ...]
    parent: tuple[str, str] | None = None  # (parent table, parent column)

    @property
    def column_names(self) -> str:
        if self.rule == "relationship":
            return f"{self.columns[0]}->{self.parent[0]}.{self.parent[1]}"
        return ",".join(self.columns)


def not_null(table: str, *cols: str) -> list[Rule]:
    return [Rule(table, "not_null", (c,)) for c in cols]


def unique(table: str, *cols: str) -> list[Rule]:
    return [Rule(table, "unique", (c,)) for c in cols]


def relationship(table: str, col: str, parent_table: str, parent_col: str) -> list[Rule]:
    return [Rule(table, "relationship", (col,), (parent_table, parent_col))]


def offending_rows(rule: Rule, table: Callable[[str], DataFrame]) -> DataFrame:
    """What breaks a rule: rows, or repeated values with their counts."""
    df, column = table(rule.table), rule.columns[0]
    if rule.rule == "not_null":
        return check_not_null(df, column)
    if rule.rule == "unique":
        return check_unique(df, column)
    if rule.rule == "unique_combination":
        return check_unique_combination(df, rule.columns)
    return check_relationship(df, column, table(rule.parent[0]), rule.parent[1])


def rule_values(rules: Sequence[Rule], table: Callable[[str], DataFrame]) -> DataFrame:
    """``(table_name, checked, value, n)``: how often each value occurs in the columns that rules look at.

    Each table is read once.  Columns that are only tested for NULL are
    counted by that alone, so they add two rows.
    """
    cells: dict[str, dict[str, Column]] = {}
    for r in rules:
        own = cells.setdefault(r.table, {})
        if r.rule == "not_null":
            own.setdefault(r.columns[0], F.when(F.col(r.columns[0]).isNotNull(), F.lit("")))
        elif r.rule == "unique_combination":
            own[",".join(r.columns)] = F.to_json(F.struct(*r.columns))
        else:
            own[r.columns[0]] = F.col(r.columns[0]).cast("string")
        if r.parent:
            cells.setdefault(r.parent[0], {})[r.parent[1]] = F.col(r.parent[1]).cast("string")
    parts = []
    for name, columns in cells.items():
        values = F.array(*[F.struct(F.lit(c).alias("checked"), v.alias("value")) for c, v in columns.items()])
        counted = table(name).select(F.inline(values)).groupBy("checked", "value").agg(F.count(F.lit(1)).alias("n"))
        parts.append(counted.select(F.lit(name).alias("table_name"), "checked", "value", "n"))
    return reduce(DataFrame.unionByName, parts)


def quality_report(
    rules: Sequence[Rule], table: Callable[[str], DataFrame], keep: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Evaluate every rule into one report row; passing rules report 0.

    All rules follow from one count of values per table.  ``keep`` stores that
    count, which is read three times.
    """
    values = keep(rule_values(rules, table))
    rows = [(r.table, r.rule, r.column_names, ",".join(r.columns), *(r.parent or (None, None))) for r in rules]
    declared = values.sparkSession.createDataFrame(
        rows, "table_name string, rule string, column_names string, checked string, parent_table string, parent_column string"
    )
    stats = values.groupBy("table_name", "checked").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"), F.count_if(F.col("value").isNotNull() & (F.col("n") > 1)).alias("repeated")
    )
    children = values.where("value is not null").join(declared.where("parent_table is not null"), ["table_name", "checked"])
    parents = values.select(F.col("table_name").alias("parent_table"), F.col("checked").alias("parent_column"), "value")
    orphans = children.join(parents, ["parent_table", "parent_column", "value"], "left_anti").groupBy("table_name", "column_names").agg(F.sum("n").alias("orphans"))
    failures = F.when(F.col("rule") == "not_null", F.col("nulls")).when(F.col("rule") == "relationship", F.col("orphans")).otherwise(F.col("repeated"))
    return (
        declared.join(stats, ["table_name", "checked"], "left")
        .join(orphans, ["table_name", "column_names"], "left")
        .withColumn("failures", F.coalesce(failures, F.lit(0)).cast("bigint"))
        .select(*REPORT_COLUMNS)
    )
