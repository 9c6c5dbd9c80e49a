"""Group totals that are kept current from row changes, without counting the whole table again."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.functions.columns import col
from lockstep.operators.diff import change_feed
from lockstep.operators.history import applied_loads, load_numbers
from lockstep.sources.tables import VersionedTable

EXACT = "decimal(38,6)"


def changed_totals(changes: DataFrame, group: str, measures: Sequence[str], change_column: str = "change_type") -> DataFrame:
    """What a change feed adds to each group: ``n`` rows and the sums of ``measures``, negative where rows leave.

    An updated row leaves its old group with its old values and enters its new one, so rows that move between groups need no
    special care. Sums are exact to six decimals; a NULL measure adds nothing.
    """
    sign = F.when(F.col(change_column).isin("delete", "update_preimage"), -1).otherwise(1)
    return changes.groupBy(col(group)).agg(F.sum(sign).alias("n"), *[
        F.coalesce(F.sum(sign * col(m).cast("decimal(28,6)")), F.lit(0)).cast(EXACT).alias(m) for m in measures])


def keep_totals(table: VersionedTable, history: DataFrame, load_col: str, keys: str | Sequence[str], group: str, measures: Sequence[str]) -> None:
    """Write the totals of every group after each load of ``history`` to ``table``: load, group, ``n`` and the measures.

    Each load is the whole table of its time. The first one counts as all new; from then on the totals of the load before are carried on by
    the changes between the two. A version of ``table`` holds the totals up to its load and says which load that is, so a run that
    starts again goes on after the last load written. Groups without rows are left out.
    """
    rows = lambda load: history.filter(F.col(load_col) == load).drop(load_col)
    done, before = applied_loads(table), None
    for load in load_numbers(history, load_col):
        if load not in done:
            old = rows(load).limit(0) if before is None else rows(before)
            totals = changed_totals(change_feed(old, rows(load), keys), group, measures)
            if before is not None:
                totals = totals.unionByName(table.read().filter(F.col(load_col) == before).drop(load_col))
            totals = totals.groupBy(col(group)).agg(*[F.sum(col(c)).cast("bigint" if c == "n" else EXACT).alias(c) for c in ("n", *measures)]).filter("n > 0")
            table.append(totals.select(F.lit(load).alias(load_col), "*"), batch=f"load-{load}", info={"operation": "totals", "load": load})
        before = load
