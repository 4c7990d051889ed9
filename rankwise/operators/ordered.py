"""Ordered computations within groups that stay balanced when one group is huge.

A plain ``Window.partitionBy(group).orderBy(...)`` sends each group to a single task, so a
department or seller that holds a third of all rows becomes one task holding a third of
the data. ``ordered_columns`` computes the same results with every task bounded:

1. ``repartitionByRange`` on (group, order, tiebreak) cuts the sorted rows into
   ``blocks`` contiguous, evenly sized blocks; a hot group simply spans many blocks.
2. Each (group, block) is windowed locally: local row numbers, ranks, running sums,
   previous/next values and block-level aggregates.
3. A summary per (group, block) is reduced to the groups that span more than one block.
   Only the first group of a block can continue from an earlier block, so this carry
   table has at most about two rows per block whatever the data size: it is broadcast.
4. Local results are corrected with the carry: row offsets, rank offsets for ties that
   straddle a block edge, distinct-value offsets for dense ranks, running-sum offsets,
   whole-group aggregates, and values just across the block edge for lag/lead.

5. A moving frame that reaches over a block edge is computed again from the few rows around
   that edge, which are stored apart; all other rows keep their local value.

The locally windowed rows are written to the shared folder between steps 2 and 3, so the summary
and the corrected output read the same blocks and the rows cross the network only twice (range
shuffle, then the shuffle on (group, block)).

``plain_ordered_columns`` has the same signature on ordinary windows. It is the
specification the blocked version is tested against, and the right tool when groups are
bounded by construction (e.g. days of a calendar after a daily aggregation).

Orders are given as ``(column, descending, nulls_last)`` tuples; ``order`` defines ties
(rank and dense_rank) and ``order + tiebreak`` must be unique within a group.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankwise.session import ensure_checkpoint_dir, shuffle_partitions, stored_at, work_dir

OrderSpec = tuple[str, bool, bool]

_BLK = "__blk"
_LRN = "__lrn"
_LN = "__ln"
_LRANK = "__lrank"
_LDENSE = "__ldense"
_P = "__c_"  # prefix of carried columns

AGGREGATES = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max}


def asc(column: str, nulls_last: bool = False) -> OrderSpec:
    return (column, False, nulls_last)


def desc(column: str, nulls_last: bool = True) -> OrderSpec:
    return (column, True, nulls_last)


def sort_expr(spec: OrderSpec) -> Column:
    name, descending, nulls_last = spec
    c = F.col(name)
    if descending:
        return c.desc_nulls_last() if nulls_last else c.desc_nulls_first()
    return c.asc_nulls_last() if nulls_last else c.asc_nulls_first()


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floordiv(a: Column, b: Column) -> Column:
    return F.floor(a / b).cast("long")


def ntile_of(position: Column, size: Column, tiles: int) -> Column:
    """Bucket of 1-based ``position`` among ``size`` rows split into ``tiles`` buckets whose
    sizes differ by at most one, the larger buckets first (the SQL ``ntile`` rule)."""
    q = _floordiv(size, F.lit(tiles))
    r = size - q * F.lit(tiles)
    big = r * (q + 1)
    return F.when(position <= big, _floordiv(position - 1, q + 1) + 1).otherwise(
        r + _floordiv(position - 1 - big, q) + 1).cast("int")


def _prepare_values(df: DataFrame, groups: Iterable[Mapping], prefix: str):
    """Materialise value expressions as named columns so both passes can see them."""
    mapping = {}
    for outputs in groups:
        for name, spec in outputs.items():
            expr = spec[0] if isinstance(spec, tuple) else spec
            if isinstance(expr, Column):
                tmp = f"{prefix}{name}"
                df = df.withColumn(tmp, expr)
                mapping[name] = tmp
            else:
                mapping[name] = expr
    return df, mapping


def plain_ordered_columns(df: DataFrame, by: list[str], order: list[OrderSpec],
                          tiebreak: list[OrderSpec] = (), *, row_number: str | None = None,
                          rank: str | None = None, dense_rank: str | None = None,
                          ntile: tuple[int, str] | None = None, lag: Mapping | None = None,
                          lead: Mapping | None = None, running_sum: Mapping | None = None,
                          running_count: Mapping | None = None, group_sum: Mapping | None = None,
                          group_count: Mapping | None = None, group_min: Mapping | None = None,
                          group_max: Mapping | None = None, group_rows: str | None = None,
                          moving: Mapping | None = None, group_first: Mapping | None = None,
                          group_last: Mapping | None = None, running_last: Mapping | None = None,
                          blocks: int | None = None) -> DataFrame:
    """Same outputs as ``ordered_columns`` with one window per group."""
    lag, lead = dict(lag or {}), dict(lead or {})
    running_sum, running_count = dict(running_sum or {}), dict(running_count or {})
    group_sum, group_count = dict(group_sum or {}), dict(group_count or {})
    group_min, group_max = dict(group_min or {}), dict(group_max or {})
    full = [sort_expr(s) for s in list(order) + list(tiebreak)]
    ties = [sort_expr(s) for s in order]
    part = Window.partitionBy(*by) if by else Window.partitionBy()
    w_full = part.orderBy(*full)
    w_cum = w_full.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_ties = part.orderBy(*ties)
    cols = {}
    if row_number or ntile:
        cols["__rn"] = F.row_number().over(w_full)
    if rank:
        cols[rank] = F.rank().over(w_ties)
    if dense_rank:
        cols[dense_rank] = F.dense_rank().over(w_ties)
    if ntile:
        cols[ntile[1]] = F.ntile(ntile[0]).over(w_full)
    for name, (c, k) in lag.items():
        cols[name] = F.lag(_as_col(c), k).over(w_full)
    for name, (c, k) in lead.items():
        cols[name] = F.lead(_as_col(c), k).over(w_full)
    for name, c in running_sum.items():
        cols[name] = F.sum(_as_col(c)).over(w_cum)
    for name, c in running_count.items():
        cols[name] = F.count(_as_col(c)).over(w_cum)
    for name, c in group_sum.items():
        cols[name] = F.sum(_as_col(c)).over(part)
    for name, c in group_count.items():
        cols[name] = F.count(_as_col(c)).over(part)
    for name, c in group_min.items():
        cols[name] = F.min(_as_col(c)).over(part)
    for name, c in group_max.items():
        cols[name] = F.max(_as_col(c)).over(part)
    for name, (c, kind, rows) in (moving or {}).items():
        cols[name] = AGGREGATES[kind](_as_col(c)).over(w_full.rowsBetween(1 - rows, Window.currentRow))
    w_whole = w_full.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    for name, c in (group_first or {}).items():
        cols[name] = F.first(_as_col(c)).over(w_whole)
    for name, c in (group_last or {}).items():
        cols[name] = F.last(_as_col(c)).over(w_whole)
    for name, c in (running_last or {}).items():
        cols[name] = F.last(_as_col(c), ignorenulls=True).over(w_cum)
    if group_rows:
        cols[group_rows] = F.count(F.lit(1)).over(part)
    out = df.withColumns(cols)
    if row_number:
        out = out.withColumnRenamed("__rn", row_number)
    elif "__rn" in cols:
        out = out.drop("__rn")
    return out


def ordered_columns(df: DataFrame, by: list[str], order: list[OrderSpec],
                    tiebreak: list[OrderSpec] = (), *, row_number: str | None = None,
                    rank: str | None = None, dense_rank: str | None = None,
                    ntile: tuple[int, str] | None = None, lag: Mapping | None = None,
                    lead: Mapping | None = None, running_sum: Mapping | None = None,
                    running_count: Mapping | None = None, group_sum: Mapping | None = None,
                    group_count: Mapping | None = None, group_min: Mapping | None = None,
                    group_max: Mapping | None = None, group_rows: str | None = None,
                    moving: Mapping | None = None, group_first: Mapping | None = None,
                    group_last: Mapping | None = None, running_last: Mapping | None = None,
                    blocks: int | None = None) -> DataFrame:
    """Add ordered per-group columns to ``df`` without ever putting a group in one task.

    by            group columns (may be empty: the whole table is one group); NULL keys
                  form a group of their own
    order         sort that defines ties for rank / dense_rank
    tiebreak      extra sort making ``order + tiebreak`` unique within a group
    row_number    name for 1..n in ``order + tiebreak``
    rank          name for 1 + rows strictly before in ``order`` (ties share, gaps follow)
    dense_rank    name for 1 + distinct ``order`` values strictly before
    ntile         (tiles, name): SQL ntile over ``order + tiebreak``
    lag / lead    {name: (column or expr, offset)}: value offset rows back / ahead
    running_sum   {name: column or expr}: sum of non-null values from the first row to
                  this one, NULL until one exists
    running_count {name: column or expr}: count of non-null values up to this row
    group_sum / group_count / group_min / group_max
                  {name: column or expr}: aggregate over the whole group on every row
    group_rows    name for the number of rows in the group
    moving        {name: (column or expr, "sum" | "count" | "min" | "max", rows)}: aggregate over this
                  row and those before it, ``rows`` in all, fewer at the start of the group. Meant
                  for frames shorter than a block: up to ``rows`` rows are copied at each edge
    group_first / group_last
                  {name: column or expr}: value of the group's first / last row, NULL included
    running_last  {name: column or expr}: latest non-null value up to this row
    blocks        number of range blocks (default ``spark.sql.shuffle.partitions``)

    The windowed blocks are written with every column of ``df``: select the columns the
    result needs first.
    """
    lag, lead = dict(lag or {}), dict(lead or {})
    running_sum, running_count = dict(running_sum or {}), dict(running_count or {})
    group_aggs = {"sum": dict(group_sum or {}), "count": dict(group_count or {}),
                  "min": dict(group_min or {}), "max": dict(group_max or {})}
    moving, running_last = dict(moving or {}), dict(running_last or {})
    ends = {"first": dict(group_first or {}), "last": dict(group_last or {})}
    by = list(by)
    order, tiebreak = list(order), list(tiebreak)
    n_blocks = blocks or shuffle_partitions(df.sparkSession)
    original = df.columns
    ensure_checkpoint_dir(df.sparkSession)

    df, values = _prepare_values(
        df, [lag, lead, running_sum, running_count, running_last, moving, *group_aggs.values(), *ends.values()], "__v_")

    full = [sort_expr(s) for s in order + tiebreak]
    ties = [sort_expr(s) for s in order]
    blocked = (df.repartitionByRange(n_blocks, *[F.col(c).asc_nulls_first() for c in by], *full)
               .withColumn(_BLK, F.spark_partition_id()))
    key = by + [_BLK]
    w_all = Window.partitionBy(*key)
    w_full = w_all.orderBy(*full)
    w_ties = w_all.orderBy(*ties)
    w_cum = w_full.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    need_ties = bool(rank or dense_rank)
    lag_k = max([k for _, k in lag.values()], default=0)
    lead_k = max([k for _, k in lead.values()], default=0)
    reach = max([rows for _, _, rows in moving.values()], default=1) - 1
    lag_cols = sorted({values[n] for n in lag})
    lead_cols = sorted({values[n] for n in lead})

    local = {_LRN: F.row_number().over(w_full), _LN: F.count(F.lit(1)).over(w_all)}
    if need_ties:
        local[_LRANK] = F.rank().over(w_ties)
        local[_LDENSE] = F.dense_rank().over(w_ties)
    for name, (_, k) in lag.items():
        local[f"__l_{name}"] = F.lag(F.col(values[name]), k).over(w_full)
    for name, (_, k) in lead.items():
        local[f"__l_{name}"] = F.lead(F.col(values[name]), k).over(w_full)
    for name in running_sum:
        local[f"__l_{name}"] = F.sum(F.col(values[name])).over(w_cum)
        local[f"__lc_{name}"] = F.count(F.col(values[name])).over(w_cum)
    for name in running_count:
        local[f"__l_{name}"] = F.count(F.col(values[name])).over(w_cum)
    for kind, outputs in group_aggs.items():
        for name in outputs:
            local[f"__l_{name}"] = AGGREGATES[kind](F.col(values[name])).over(w_all)
    for name, (_, kind, rows) in moving.items():
        local[f"__l_{name}"] = AGGREGATES[kind](F.col(values[name])).over(w_full.rowsBetween(1 - rows, Window.currentRow))
    for name in running_last:
        local[f"__l_{name}"] = F.last(F.col(values[name]), ignorenulls=True).over(w_cum)
    end_fn = {"first": F.first, "last": F.last}
    for kind, outputs in ends.items():
        for name in outputs:
            local[f"__l_{name}"] = end_fn[kind](F.col(values[name])).over(
                w_full.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    # The block of a row depends on range bounds sampled from the input, and the input
    # order after a shuffle is not deterministic, so two executions of the range shuffle
    # may cut different blocks. The locally windowed rows are therefore written once under
    # spark.checkpoint.dir: the carry summary and the final output both read the same
    # blocks, neither shuffles the rows again, and a lost executor never re-samples
    # bounds mid-query.
    x = stored_at(blocked.withColumns(local), work_dir(df.sparkSession, "ordered"))

    # Only groups that span several blocks carry anything over, at most about two per block, and
    # the first and last rows of a block tell all that it carries.
    edge_rows = x.where((F.col(_LRN) <= max(lead_k, reach, 1)) | (F.col(_LRN) > F.col(_LN) - max(lag_k, reach, 1)))
    if by:
        several = (x.where(F.col(_LRN) == 1).groupBy(*by).agg(F.min(_BLK).alias("__low"), F.max(_BLK).alias("__high"))
                   .where("__low < __high").select(*[F.col(c).alias(f"__s_{c}") for c in by]))
        edge_rows = edge_rows.join(F.broadcast(several), [F.col(c).eqNullSafe(F.col(f"__s_{c}")) for c in by], "left_semi")
    if reach:  # moving frames need these rows again: keep them, so that the blocks are not searched each time
        edge_rows = stored_at(edge_rows, work_dir(df.sparkSession, "ordered_edges"))
    summary = [F.max(_LN).alias("n")]
    if need_ties:
        tie_struct = F.struct(*[F.col(c) for c, _, _ in order])
        summary += [F.min_by(tie_struct, F.col(_LRN)).alias("first_v"),
                    F.max_by(tie_struct, F.col(_LRN)).alias("last_v"),
                    (F.max(_LN) - F.max_by(F.col(_LRANK), F.col(_LRN)) + 1).alias("n_last"),
                    F.max(_LDENSE).alias("nd")]
    for j in range(lag_k):
        summary.append(F.max_by(F.struct(*[F.col(c) for c in lag_cols]),
                                F.when(F.col(_LRN) == F.col(_LN) - j, F.col(_LRN))).alias(f"tail{j}"))
    for j in range(lead_k):
        summary.append(F.max_by(F.struct(*[F.col(c) for c in lead_cols]),
                                F.when(F.col(_LRN) == j + 1, F.col(_LRN))).alias(f"head{j}"))
    for name in running_sum:
        summary.append(F.max_by(f"__lc_{name}", _LRN).alias(f"bc_{name}"))
    for name in (*running_sum, *running_count, *running_last):
        summary.append(F.max_by(f"__l_{name}", _LRN).alias(f"bs_{name}"))
    for outputs in (*group_aggs.values(), *ends.values()):  # the same on all rows of a block
        summary += [F.first(f"__l_{name}").alias(f"bg_{name}") for name in outputs]
    per_block = edge_rows.groupBy(*key).agg(*summary)

    w_group = Window.partitionBy(*by) if by else Window.partitionBy()
    spanning = (per_block.withColumn("nb", F.count(F.lit(1)).over(w_group))
                .where(F.col("nb") > 1).drop("nb"))
    w_seq = w_group.orderBy(_BLK)
    w_prev = w_seq.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = {"off": F.coalesce(F.sum("n").over(w_prev), F.lit(0)),
                  "tot_n": F.sum("n").over(w_group)}
    for name in running_sum:
        carry_cols[f"rs_{name}"] = F.sum(f"bs_{name}").over(w_prev)
        carry_cols[f"rc_{name}"] = F.coalesce(F.sum(f"bc_{name}").over(w_prev), F.lit(0))
    for name in running_count:
        carry_cols[f"rs_{name}"] = F.coalesce(F.sum(f"bs_{name}").over(w_prev), F.lit(0))
    for name in running_last:
        carry_cols[f"rs_{name}"] = F.last(f"bs_{name}", ignorenulls=True).over(w_prev)
    combine = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}
    for kind, outputs in group_aggs.items():
        for name in outputs:
            carry_cols[f"g_{name}"] = combine[kind](f"bg_{name}").over(w_group)
    for kind, outputs in ends.items():
        for name in outputs:
            carry_cols[f"g_{name}"] = end_fn[kind](f"bg_{name}").over(
                w_seq.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    carry = spanning.withColumns(carry_cols)
    if need_ties:
        carry = carry.withColumn("cont", F.when(F.lag(_BLK).over(w_seq).isNull(), F.lit(False))
                                 .otherwise(F.lag("last_v").over(w_seq).eqNullSafe(F.col("first_v"))))
        run_tail = F.sum("n_last").over(
            Window.partitionBy(*by, "last_v").orderBy(_BLK)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        carry = carry.withColumn("__run_tail", run_tail).withColumns({
            "eq_before": F.when(F.col("cont"), F.lag("__run_tail").over(w_seq)).otherwise(F.lit(0)),
            "dense_off": (F.coalesce(F.sum("nd").over(w_prev), F.lit(0))
                          - F.coalesce(F.sum(F.col("cont").cast("int")).over(w_prev), F.lit(0))),
        })

    def _key_cond(prefix: str) -> list[Column]:
        return ([F.col(c).eqNullSafe(F.col(f"{prefix}{c}")) for c in by]
                + [F.col(_BLK) == F.col(f"{prefix}{_BLK}")])

    # The carry table (at most ~2 rows per block) feeds the offsets and the edge values;
    # keeping it once avoids reading the windowed rows again for the second use.
    carry = carry.checkpoint(eager=True)

    keep = ["off", "tot_n", *[c for c in carry_cols if c not in ("off", "tot_n")]]
    if need_ties:
        keep += ["cont", "eq_before", "dense_off"]
    carry_small = carry.select(*[F.col(c).alias(f"{_P}{c}") for c in key + keep])
    y = x.join(F.broadcast(carry_small), on=_key_cond(_P), how="left")
    if reach:
        near = edge_rows.join(F.broadcast(carry_small), on=_key_cond(_P))
        y = _moving_across_edges(y, near, carry, by, {name: (values[name], kind, rows) for name, (_, kind, rows) in moving.items()})

    off = F.coalesce(F.col(f"{_P}off"), F.lit(0))
    grn = off + F.col(_LRN)
    spans = F.col(f"{_P}{_BLK}").isNotNull()
    size = F.when(spans, F.col(f"{_P}tot_n")).otherwise(F.col(_LN))
    out_cols = {"__grn": grn}
    if row_number:
        out_cols[row_number] = grn.cast("int")
    if rank:
        eq = F.coalesce(F.col(f"{_P}eq_before"), F.lit(0))
        out_cols[rank] = (off + F.col(_LRANK)
                          - F.when(F.col(_LRANK) == 1, eq).otherwise(F.lit(0))).cast("int")
    if dense_rank:
        cont = F.coalesce(F.col(f"{_P}cont"), F.lit(False)).cast("int")
        out_cols[dense_rank] = (F.coalesce(F.col(f"{_P}dense_off"), F.lit(0))
                                + F.col(_LDENSE) - cont).cast("int")
    if ntile:
        out_cols[ntile[1]] = ntile_of(grn, size, ntile[0])
    if group_rows:
        out_cols[group_rows] = size.cast("long")
    for name in running_sum:
        total_count = F.col(f"__lc_{name}") + F.coalesce(F.col(f"{_P}rc_{name}"), F.lit(0))
        summed = (F.coalesce(F.col(f"__l_{name}"), F.lit(0))
                  + F.coalesce(F.col(f"{_P}rs_{name}"), F.lit(0)))
        out_cols[name] = F.when(total_count > 0, summed)
    for name in running_count:
        out_cols[name] = (F.col(f"__l_{name}")
                          + F.coalesce(F.col(f"{_P}rs_{name}"), F.lit(0))).cast("long")
    for outputs in (*group_aggs.values(), *ends.values()):
        for name in outputs:
            out_cols[name] = F.when(spans, F.col(f"{_P}g_{name}")).otherwise(F.col(f"__l_{name}"))
    for name in running_last:
        out_cols[name] = F.coalesce(f"__l_{name}", f"{_P}rs_{name}")
    for name in moving:
        out_cols[name] = F.col(f"__l_{name}")
    y = y.withColumns(out_cols)

    # Values just across a block edge for lag / lead, looked up by global row number.
    if lag or lead:
        edge_parts = []
        if lag:
            edge_parts.append(("lag", lag_k, lag_cols, lambda j: F.col("off") + F.col("n") - j,
                               lambda j: F.col("n") - j >= 1, "tail"))
        if lead:
            edge_parts.append(("lead", lead_k, lead_cols, lambda j: F.col("off") + j + 1,
                               lambda j: F.col("n") >= j + 1, "head"))
        for kind, kmax, cols, pos, valid, stem in edge_parts:
            edges = carry.select(*by, F.explode(F.array(*[
                F.when(valid(j), F.struct(pos(j).alias("grn"), F.col(f"{stem}{j}").alias("v")))
                for j in range(kmax)])).alias("e")).where(F.col("e").isNotNull())
            edges = edges.select(*[F.col(c).alias(f"__e_{c}") for c in by],
                                 F.col("e.grn").alias("__e_grn"), F.col("e.v").alias("__e_v"))
            specs = lag if kind == "lag" else lead
            for k in sorted({k for _, k in specs.values()}):
                target = F.col("__grn") - k if kind == "lag" else F.col("__grn") + k
                near_edge = (F.col(_LRN) <= k) if kind == "lag" else (F.col(_LRN) > F.col(_LN) - k)
                e = edges.select(*[F.col(c).alias(f"{c}_{kind}{k}") for c in edges.columns])
                cond = ([F.col(c).eqNullSafe(F.col(f"__e_{c}_{kind}{k}")) for c in by]
                        + [target == F.col(f"__e_grn_{kind}{k}"), near_edge])
                y = y.join(F.broadcast(e), on=cond, how="left")
                for name, (_, kk) in specs.items():
                    if kk != k:
                        continue
                    y = y.withColumn(name, F.when(near_edge, F.col(f"__e_v_{kind}{k}.{values[name]}"))
                                     .otherwise(F.col(f"__l_{name}")))
                y = y.drop(*e.columns)

    produced = [c for c in [row_number, rank, dense_rank, ntile[1] if ntile else None, group_rows]
                if c]
    produced += [*lag, *lead, *running_sum, *running_count, *running_last]
    for outputs in (*group_aggs.values(), moving, *ends.values()):
        produced += list(outputs)
    return y.select(*original, *produced)


def _moving_across_edges(y: DataFrame, near: DataFrame, carry: DataFrame, by: list[str], moving: Mapping) -> DataFrame:
    """Compute ``moving`` again for the rows of ``y`` whose frame begins in an earlier block.

    These rows stand at the start of a block that continues a group. They are taken from ``near``,
    the rows around the block edges, put together with copies of the rows just before that block,
    wherever those are stored, and windowed for each edge on its own. All other rows pass through.
    """
    reach = max(rows for _, _, rows in moving.values()) - 1
    start = F.coalesce(F.col(f"{_P}off"), F.lit(0))
    at_edge = (start > 0) & (F.col(_LRN) <= reach)
    used = sorted({column for column, _, _ in moving.values()})
    near = near.withColumn("__at", start + F.col(_LRN))
    edges = carry.where("off > 0").select(*[F.col(c).alias(f"__e_{c}") for c in by], F.col("off").alias("__start"))
    before = (near.where(F.col(_LRN) > F.col(_LN) - reach)
              .select(*by, "__at", *[c for c in used if c not in by])
              .join(F.broadcast(edges), [*[F.col(c).eqNullSafe(F.col(f"__e_{c}")) for c in by],
                                         F.col("__start") >= F.col("__at"), F.col("__start") < F.col("__at") + reach])
              .drop(*[f"__e_{c}" for c in by]).withColumn("__copy", F.lit(True)))
    around = near.where(at_edge).withColumns({"__start": start, "__copy": F.lit(False)}).unionByName(before, allowMissingColumns=True)
    edge = Window.partitionBy(*by, "__start").orderBy("__at")
    mended = around.withColumns({f"__l_{name}": AGGREGATES[kind](F.col(column)).over(edge.rowsBetween(1 - rows, Window.currentRow))
                                 for name, (column, kind, rows) in moving.items()})
    return y.where(~at_edge).unionByName(mended.where(~F.col("__copy")).select(*y.columns))
