"""The range-blocked ordered operator equals plain windows, whatever the block count."""

import random

import pytest
from pyspark.sql import functions as F

from rankwise.operators.ordered import (asc, desc, ntile_of, ordered_columns,
                                        plain_ordered_columns)


def outputs():
    return dict(
        row_number="rn", rank="rk", dense_rank="dr", ntile=(4, "nt"),
        lag={"p1": ("amt", 1), "p2": ("amt", 2), "pv": ("v", 1)},
        lead={"n1": ("v", 1), "n3": ("amt", 3)},
        running_sum={"rs": F.col("amt").cast("decimal(20,2)")}, running_count={"rc": "amt"},
        group_sum={"gs": F.col("amt").cast("decimal(20,2)")}, group_count={"gc": "v"},
        group_min={"gmin": "v"}, group_max={"gmax": "v"}, group_rows="gr",
        moving={"m3": (F.col("amt").cast("decimal(20,2)"), "sum", 3), "m1": ("v", "max", 1),
                "m25": ("amt", "min", 25), "mc": ("v", "count", 40), "mx": ("v", "max", 500)},
        group_first={"gf": "amt", "gfi": "id"}, group_last={"gl": "amt", "gli": F.col("id") + 1},
        running_last={"rl": "amt", "rls": F.when(F.col("v") == 8, F.struct("id", "amt"))})


def _frame(spark, seed, n=300):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # one hot group, a NULL group and a few small ones
        g = rnd.choice(["hot"] * 6 + ["b", None, "c", "d"])
        v = rnd.choice([None, 1, 2, 2, 3, 5, 5, 5, 8, 13])
        amt = rnd.choice([None, 1.25, 2.5, 10.0, 3.75, 0.0, -4.5])
        rows.append((i, g, v, amt))
    return spark.createDataFrame(rows, "id long, g string, v int, amt double")


def _same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("seed,blocks", [(1, 1), (2, 3), (3, 7), (4, 16)])
def test_blocked_equals_plain_grouped(spark, seed, blocks):
    df = _frame(spark, seed)
    order, tiebreak = [desc("v", nulls_last=True)], [asc("id")]
    blocked = ordered_columns(df, ["g"], order, tiebreak, blocks=blocks, **outputs())
    plain = plain_ordered_columns(df, ["g"], order, tiebreak, **outputs())
    assert _same(blocked, plain)


@pytest.mark.parametrize("blocks", [2, 9])
def test_blocked_equals_plain_whole_table(spark, blocks):
    df = _frame(spark, 11)
    order, tiebreak = [asc("v")], [desc("id")]
    blocked = ordered_columns(df, [], order, tiebreak, blocks=blocks, **outputs())
    plain = plain_ordered_columns(df, [], order, tiebreak, **outputs())
    assert _same(blocked, plain)


def test_one_value_spanning_every_block(spark):
    """A tie run longer than a block: ranks stay shared across block edges."""
    rows = [(i, "x", 7 if i < 40 else i) for i in range(60)]
    df = spark.createDataFrame(rows, "id long, g string, v int")
    out = ordered_columns(df, ["g"], [asc("v")], [asc("id")], blocks=6, row_number="rn",
                          rank="rk", dense_rank="dr").collect()
    by_id = {r.id: r for r in out}
    assert {by_id[i].rk for i in range(40)} == {1}
    assert {by_id[i].dr for i in range(40)} == {1}
    assert by_id[40].rk == 41 and by_id[40].dr == 2
    assert sorted(r.rn for r in out) == list(range(1, 61))


def test_rank_laws_hold(spark):
    out = ordered_columns(_frame(spark, 5), ["g"], [desc("v")], [asc("id")], blocks=5,
                          row_number="rn", rank="rk", dense_rank="dr").collect()
    assert all(r.dr <= r.rk <= r.rn for r in out)


def test_empty_input_keeps_schema(spark):
    df = _frame(spark, 1).limit(0)
    out = ordered_columns(df, ["g"], [asc("v")], [asc("id")], row_number="rn", rank="rk")
    assert out.count() == 0
    assert out.columns == df.columns + ["rn", "rk"]


def test_ntile_rule(spark):
    rows = [(n, i) for n in (1, 3, 4, 5, 7, 10) for i in range(1, n + 1)]
    df = spark.createDataFrame(rows, "n int, i int")
    got = df.select("n", "i", ntile_of(F.col("i"), F.col("n"), 4).alias("t")).collect()
    for r in got:
        q, rem = divmod(r.n, 4)
        sizes = [q + 1] * rem + [q] * (4 - rem)
        bounds, acc = [], 0
        for s in sizes:
            acc += s
            bounds.append(acc)
        expected = next(k + 1 for k, b in enumerate(bounds) if r.i <= b)
        assert r.t == expected


def test_ntile_of_groups_beyond_the_integer_range(spark):
    from rankwise.operators.ordered import ntile_of
    big = spark.createDataFrame([(1, 4 * 10**9), (3 * 10**9, 4 * 10**9), (4 * 10**9, 4 * 10**9)], "p long, n long")
    assert [r[0] for r in big.select(ntile_of(F.col("p"), F.col("n"), 4)).collect()] == [1, 3, 4]
