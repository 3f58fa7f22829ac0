"""Spark jobs equal their reference SQL run by DuckDB over the same tables."""

import math
import os
from decimal import Decimal

import duckdb
import pytest

from tidewater import jobs
from tidewater.oracles import ORACLE_SQL
from tidewater.plans import dimensions
from tidewater.sources.tables import SCHEMAS, table_path

ORDERED = {"snapshot_orders_by_delivery_date_status", "snapshot_top_delivery_dates", "snapshot_top_customers",
           "snapshot_pending_items_by_product", "most_changed_records"}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, Decimal):
        return Decimal(v).quantize(Decimal("0.000000001"))
    if isinstance(v, list):
        return tuple(v)
    return v


def _duck(root, sql):
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_equals_reference_sql(spark, name, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = [tuple(_norm(x) for x in r) for r in getattr(jobs, name)(spark, root).collect()]
    want = _duck(root, ORACLE_SQL[name])
    if name in ORDERED:
        assert got == want
    else:
        assert sorted(got, key=repr) == sorted(want, key=repr)


def test_fixed_dimensions_equal_reference_sql(spark, small_root):
    for build, sql in ((dimensions.calendar_dimension, dimensions.CALENDAR_DIMENSION_SQL),
                       (dimensions.order_status_dimension, dimensions.ORDER_STATUS_DIMENSION_SQL)):
        assert sorted(map(tuple, build(spark).collect())) == sorted(_duck(small_root, sql))
