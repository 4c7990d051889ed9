"""As-of join: the latest earlier change for every row of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankwise.operators.ordered import asc, ordered_columns


def with_latest_before(rows: DataFrame, changes: DataFrame, by: str, at: str, row_key: str, change_key: str,
                       name: str = "latest") -> DataFrame:
    """Add to ``rows`` the struct ``name``: the columns of the latest change strictly before ``at``.

    Both tables have the columns ``by`` and ``at``; a change whose ``at`` is NULL comes before all
    others. ``row_key`` and ``change_key`` are unique numbers; of changes at one time the one with
    the greatest key counts. Rows without an earlier change get NULL.

    Rows and changes are put in one order and the latest change is carried along it. So no
    row meets more than one change, and a key with very many of either is spread over many tasks.
    """
    events = changes.select(F.col(by), F.col(at), F.lit(1).alias("__change"), F.col(change_key).alias("__key"),
                            F.struct(*changes.columns).alias("__latest"))
    both = rows.withColumns({"__change": F.lit(0), "__key": F.col(row_key)}).unionByName(events, allowMissingColumns=True)
    # at the same time a row comes first, so it doesn't see that change
    ordered = ordered_columns(both, [by], [asc(at)], [asc("__change"), asc("__key")], running_last={name: "__latest"})
    return ordered.where("__change = 0").select(*rows.columns, name)
