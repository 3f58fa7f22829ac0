"""scan_last equals a brute-force scan for random keys, positions, nulls and chunk counts."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.operators.sequence import PositionSpace, scan_last

rows_strategy = st.lists(
    st.tuples(st.integers(0, 3), st.integers(-50, 50), st.one_of(st.none(), st.integers(0, 9))),
    min_size=1, max_size=60, unique_by=lambda r: (r[0], r[1]))


def brute(rows, inclusive, reverse):
    out = {}
    for k, pos, _ in rows:
        mine = [r for r in rows if r[0] == k and r[2] is not None
                and ((r[1] < pos or (inclusive and r[1] == pos)) if not reverse else (r[1] > pos or (inclusive and r[1] == pos)))]
        if not mine:
            out[(k, pos)] = None
        else:
            pick = max(mine, key=lambda r: r[1]) if not reverse else min(mine, key=lambda r: r[1])
            out[(k, pos)] = pick[2]
    return out


@settings(max_examples=12, deadline=None)
@given(rows=rows_strategy, chunks=st.integers(1, 9), inclusive=st.booleans(), reverse=st.booleans())
def test_scan_last_matches_brute_force(spark, rows, chunks, inclusive, reverse):
    df = spark.createDataFrame(rows, "k int, pos long, v long")
    space = PositionSpace(-50, 50, chunks)
    got = scan_last(df, ["k"], [F.col("pos")], F.col("pos"), F.col("v"), "out", space,
                    inclusive=inclusive, reverse=reverse).collect()
    assert {(r["k"], r["pos"]): r["out"] for r in got} == brute(rows, inclusive, reverse)
