"""Property tests: on any small frame, the blocked operator equals plain windows."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rankwise.operators.ordered import asc, desc, ordered_columns, plain_ordered_columns

ROWS = st.lists(st.tuples(st.sampled_from(["a", "a", "a", "b", None]),
                          st.one_of(st.none(), st.integers(-3, 3)),
                          st.one_of(st.none(), st.sampled_from([0.0, 1.5, -2.25, 10.0]))),
                min_size=0, max_size=40)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=ROWS, blocks=st.integers(1, 6), descending=st.booleans())
def test_blocked_matches_plain(spark, rows, blocks, descending):
    df = spark.createDataFrame([(i, g, v, a) for i, (g, v, a) in enumerate(rows)],
                               "id long, g string, v int, a double")
    order = [desc("v") if descending else asc("v")]
    outputs = dict(row_number="rn", rank="rk", dense_rank="dr", ntile=(3, "nt"),
                   lag={"p": ("a", 1)}, lead={"n": ("v", 2)},
                   running_sum={"rs": F.col("a").cast("decimal(20,2)")},
                   group_sum={"gs": F.col("a").cast("decimal(20,2)")}, group_rows="gr",
                   moving={"m2": ("a", "max", 2), "m7": ("v", "sum", 7)}, group_first={"f": "a"}, group_last={"l": "v"}, running_last={"rl": "a"})
    got = ordered_columns(df, ["g"], order, [asc("id")], blocks=blocks, **outputs)
    want = plain_ordered_columns(df, ["g"], order, [asc("id")], **outputs).select(*got.columns)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
    for r in got.collect():
        assert r.dr <= r.rk <= r.rn
    tiles = Counter((r.g, r.nt) for r in got.collect())
    for g in {r.g for r in got.collect()}:
        sizes = [c for (gg, _), c in tiles.items() if gg == g]
        assert max(sizes) - min(sizes) <= 1
