"""How likely open orders are to be completed soon, learned from how earlier ones went."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.sequence import PositionSpace, scan_last
from tidewater.plans.dimensions import STATUSES
from tidewater.plans.warehouse import checkpointed

# Orders older, or longer without a change, than so many days are alike.
OLDEST = 21
# A group's share is drawn towards the wider group's as if so many of its orders had that one.
PRIOR_ORDERS = 10


def _days(since: str, until: Column) -> Column:
    """Whole days between two times, at most OLDEST."""
    return F.least(F.timestamp_diff("DAY", F.col(since), until), F.lit(OLDEST)).cast("int")


def completion_probability(accepted: DataFrame, space: PositionSpace, at: dt.datetime, days: int = 7) -> DataFrame:
    """Every order open at `at` with the probability that it is completed within `days` days: order_id, status, probability.

    accepted: accepted order rows (order_id, seq, status_sk) with their arrival
    (ingest_ts), all before `at`.

    The log is looked at as it stood `days` days before `at` and every day before
    that. Of the orders open then, the share completed in the following `days` days
    is taken by status, age and time since the last change. Shares of small groups
    are drawn towards those of all orders of that age, and these to the overall one.
    Before anything is known the probability is one half.
    """
    end = F.lit(at).cast("timestamp_ntz")
    order, seq = ["order_id"], F.col("seq")
    arrived, done = F.col("ingest_ts"), [sk for sk, _, is_open in STATUSES if not is_open]
    rows = scan_last(accepted, order, [seq], seq, arrived, "next_row", space, reverse=True, keep_chunk=True)
    rows = scan_last(rows, order, [seq], seq, F.when(F.col("status_sk").isin(done), arrived), "completed", space, reverse=True, counted=accepted)
    first = accepted.groupBy("order_id").agg(F.min("ingest_ts").alias("first_row"))
    rows = rows.where(~F.col("status_sk").isin(done)).join(first, "order_id")

    # A row is the order's state at the days after it, up to the next row.
    newest = F.greatest(F.lit(days), F.ceil(_day_number(F.coalesce("next_row", end), end)))
    oldest = F.floor(_day_number(arrived, end))
    seen = rows.where(oldest >= newest).select("*", F.explode(F.sequence(newest, oldest)).alias("days_before"))
    moment = F.timestamp_add("DAY", -F.col("days_before").cast("int"), end)
    in_time = F.coalesce(F.col("completed") < F.timestamp_add("DAY", F.lit(days), moment), F.lit(False)).cast("int")
    states = seen.select("status_sk", _days("first_row", moment).alias("age"), _days("ingest_ts", moment).alias("idle"), in_time.alias("done"))
    # At most statuses * OLDEST * OLDEST groups.
    groups = checkpointed(states.groupBy("status_sk", "age", "idle").agg(F.count("*").alias("n"), F.sum("done").alias("done")), "groups")
    n, n_done = groups.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("done"), F.lit(0))).first()
    by_age = groups.groupBy("age").agg(F.sum("n").alias("n_age"), F.sum("done").alias("done_age"))

    open_now = rows.where("next_row IS NULL").select("order_id", "status_sk", _days("first_row", end).alias("age"), _days("ingest_ts", end).alias("idle"))
    known = open_now.join(F.broadcast(by_age), "age", "left").join(F.broadcast(groups), ["status_sk", "age", "idle"], "left")
    drawn = lambda done_, n_, wider: (F.coalesce(done_, F.lit(0)) + PRIOR_ORDERS * wider) / (F.coalesce(n_, F.lit(0)) + F.lit(PRIOR_ORDERS))
    of_age = drawn(F.col("done_age"), F.col("n_age"), F.lit((n_done + 1) / (n + 2)))
    code = F.element_at(F.create_map(*(F.lit(v) for sk, name, _ in STATUSES for v in (sk, name))), F.col("status_sk").cast("int"))
    return known.select("order_id", code.alias("status"), drawn(F.col("done"), F.col("n"), of_age).alias("probability"))


def _day_number(time: Column, end: Column) -> Column:
    """Days from a time to the end, with fractions."""
    return F.timestamp_diff("MICROSECOND", time, end) / F.lit(86_400_000_000)
