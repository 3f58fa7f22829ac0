"""Reusable data-quality rules evaluated over whole tables.

Each rule becomes aggregate columns, so a suite over a table is one scan plus
one grouped count per uniqueness rule, and only one row per rule reaches the
driver. Nulls are skipped except by not_null; unique counts every row of a
repeated value; in_set is exact (case and spaces count); between passes when
the share of passing non-null values reaches `mostly`, or when there are none.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    check_name: str
    column: str
    values: tuple = ()
    min_value: object = None
    strict_min: bool = False
    mostly: float = 1.0
    options: dict = field(default_factory=dict)

    def failing(self) -> Column:
        """True on a row counted as unexpected (not used for unique)."""
        c = F.col(self.column)
        if self.check_name == "not_null":
            return c.isNull()
        if self.check_name == "in_set":
            return c.isNotNull() & ~c.isin(*self.values)
        if self.check_name == "between":
            ok = (c > F.lit(self.min_value)) if self.strict_min else (c >= F.lit(self.min_value))
            return c.isNotNull() & ~ok
        raise ValueError(f"no row predicate for {self.check_name}")


def not_null(column: str) -> Rule:
    return Rule("not_null", column)


def unique(column: str) -> Rule:
    return Rule("unique", column)


def in_set(column: str, values) -> Rule:
    return Rule("in_set", column, values=tuple(values))


def between(column: str, min_value, strict_min: bool = False, mostly: float = 1.0) -> Rule:
    return Rule("between", column, min_value=min_value, strict_min=strict_min, mostly=mostly)


def _success(rule: Rule, unexpected: Column, non_null: Column) -> Column:
    if rule.check_name == "between":
        share = F.try_divide((non_null - unexpected).cast("double"), non_null.cast("double"))
        return (non_null == 0) | (share >= F.lit(rule.mostly))
    return unexpected == 0


def _percent(rule: Rule, unexpected: Column, elements: Column, non_null: Column) -> Column:
    base = elements if rule.check_name == "not_null" else non_null
    return F.coalesce(F.try_divide(unexpected.cast("double") * 100.0, base.cast("double")), F.lit(0.0))


def check(df: DataFrame, rule: Rule) -> DataFrame:
    """One rule over a whole table: element_count, unexpected_count, unexpected_percent, success."""
    c = F.col(rule.column)
    if rule.check_name == "unique":
        per_value = df.groupBy(c.alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
        stats = per_value.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("element_count"),
            F.coalesce(F.sum(F.when(F.col("_v").isNotNull(), F.col("_n"))), F.lit(0)).cast("long").alias("_non_null"),
            F.coalesce(F.sum(F.when(F.col("_v").isNotNull() & (F.col("_n") > 1), F.col("_n"))), F.lit(0)).cast("long")
            .alias("unexpected_count"))
    else:
        stats = df.agg(
            F.count(F.lit(1)).cast("long").alias("element_count"),
            F.count(c).cast("long").alias("_non_null"),
            F.count_if(rule.failing()).cast("long").alias("unexpected_count"))
    u, e, n = F.col("unexpected_count"), F.col("element_count"), F.col("_non_null")
    return stats.select("element_count", "unexpected_count", _percent(rule, u, e, n).alias("unexpected_percent"),
                        _success(rule, u, n).alias("success"))


def check_rows(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """All given row rules over a table in one scan: a row per rule with check_name, column_name, counts and success."""
    verdicts = []
    for rule in rules:
        elements, non_null, unexpected = F.count(F.lit(1)), F.count(rule.column), F.count_if(rule.failing())
        verdicts.append(F.struct(
            F.lit(rule.check_name).alias("check_name"), F.lit(rule.column).alias("column_name"), elements.alias("element_count"),
            unexpected.alias("unexpected_count"), _success(rule, unexpected, non_null).alias("success")))
    return df.agg(F.array(*verdicts).alias("verdicts")).select(F.inline("verdicts"))


def run_suite(tables: Mapping[str, DataFrame], suite: list[tuple[str, Rule]]) -> DataFrame:
    """Every (table, rule) of a suite as one row; no rule stops the others.

    A table is read once for all its row rules, and once for each uniqueness rule.
    """
    parts = []
    for table in dict.fromkeys(table for table, _ in suite):
        rules = [rule for name, rule in suite if name == table]
        row_rules = [rule for rule in rules if rule.check_name != "unique"]
        found = [check_rows(tables[table], row_rules)] if row_rules else []
        for rule in rules:
            if rule.check_name == "unique":
                found.append(check(tables[table], rule).withColumns({"check_name": F.lit("unique"), "column_name": F.lit(rule.column)}))
        parts += [part.withColumn("table_name", F.lit(table)) for part in found]
    columns = ["table_name", "check_name", "column_name", "element_count", "unexpected_count", "success"]
    return reduce(DataFrame.unionByName, [part.select(*columns) for part in parts])


def verdict(results: DataFrame) -> DataFrame:
    """One row: did every check of a suite pass."""
    return results.agg(F.bool_and("success").alias("all_passed"), F.count(F.lit(1)).alias("checks"))


def failing_rows(df: DataFrame, rule: Rule, key: str) -> DataFrame:
    """The rows a rule counts as unexpected, identified by `key`."""
    if rule.check_name == "unique":
        dups = df.groupBy(rule.column).agg(F.count(F.lit(1)).alias("_n")).filter(
            F.col(rule.column).isNotNull() & (F.col("_n") > 1)).select(rule.column)
        return df.join(dups, rule.column, "left_semi").select(F.col(key).alias("entity_id"))
    return df.filter(rule.failing()).select(F.col(key).alias("entity_id"))
