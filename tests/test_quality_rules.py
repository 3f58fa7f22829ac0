"""The reusable quality rules on small worked cases."""

import pytest

from tidewater.operators import quality as q


def _one(spark, values, ddl, rule):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    r = q.check(df, rule).first()
    return r["element_count"], r["unexpected_count"], r["success"]


def test_not_null(spark):
    assert _one(spark, [1, None], "c int", q.not_null("c")) == (2, 1, False)


def test_unique_counts_every_repeated_row_and_skips_nulls(spark):
    assert _one(spark, [1, 1, 2, None, None], "c int", q.unique("c")) == (5, 2, False)


def test_in_set_is_exact(spark):
    assert _one(spark, ["PENDING", "pending", None], "c string", q.in_set("c", ["PENDING"])) == (3, 1, False)


@pytest.mark.parametrize("bad,passes", [(1, True), (2, False)])
def test_between_with_tolerance(spark, bad, passes):
    values = [1.0] * (100 - bad) + [0.0] * bad
    rule = q.between("c", 0, strict_min=True, mostly=0.99)
    assert _one(spark, values, "c double", rule) == (100, bad, passes)


@pytest.mark.parametrize("rule", [q.not_null("c"), q.unique("c"), q.in_set("c", [1]), q.between("c", 0, True, 0.99)])
def test_empty_table_passes(spark, rule):
    assert _one(spark, [], "c int", rule) == (0, 0, True)


def test_suite_runs_every_rule_and_gives_one_verdict(spark):
    t = {"a": spark.createDataFrame([(1,), (None,)], "c int"), "b": spark.createDataFrame([(1,), (2,)], "c int")}
    results = q.run_suite(t, [("a", q.not_null("c")), ("b", q.unique("c"))])
    assert sorted((r["table_name"], r["success"]) for r in results.collect()) == [("a", False), ("b", True)]
    assert q.verdict(results).first()["all_passed"] is False
