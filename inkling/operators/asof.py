"""As-of lookup: for each row, the nearest event of a small event table in time.

Spark has no as-of join. Joining every row with every event of its group and
keeping the nearest would multiply the big side by the number of events. Here
the events are turned into disjoint validity intervals per group, each
interval is listed under the UTC days it touches, and a row joins only the
intervals of its own day: an equi-join with a handful of candidates per row.
Rows outside the events' span are clamped to its first or last day, where the
open-ended first or last interval catches them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkling.functions.times import utc_date

from inkling.operators.objects import broadcast_if_small as _maybe_broadcast
from inkling.operators.objects import materialize


def asof_lookup(
    rows: DataFrame,
    events: DataFrame,
    by: list[str],
    row_time: str,
    event_time: str,
    event_id: str,
    payload: list[str],
    direction: str,
) -> DataFrame:
    """Add ``payload`` of one event of the same ``by`` group to each row (null if none).

    ``direction="next"``: the earliest event with ``event_time > row_time``,
    ties to the smaller ``event_id``. ``direction="previous"``: the latest
    event with ``event_time <= row_time``, ties to the larger ``event_id``.
    """
    if direction not in ("next", "previous"):
        raise ValueError("direction must be 'next' or 'previous'")
    ev = events.select(*by, F.col(event_time).alias("_t"), F.col(event_id).alias("_id"), *payload)
    order = Window.partitionBy(*by).orderBy("_t", "_id")
    if direction == "next":
        # Event k is the answer for row times in [start of k-1, start of k).
        ev = ev.withColumn("_lo", F.lag("_t").over(order)).withColumn("_hi", F.col("_t"))
    else:
        # Event k is the answer for row times in [start of k, start of k+1).
        ev = ev.withColumn("_lo", F.col("_t")).withColumn("_hi", F.lead("_t").over(order))
    span = Window.partitionBy(*by)
    ev = ev.withColumn("_first_day", F.min(utc_date(F.col("_t"))).over(span)).withColumn(
        "_last_day", F.max(utc_date(F.col("_t"))).over(span)
    )
    # The event table is small; computing it once here keeps the bounds, the
    # intervals and their size checks from each re-running its derivation.
    ev = materialize(ev)
    bounds = ev.select(*by, "_first_day", "_last_day").distinct()
    intervals = ev.where(F.col("_lo").isNull() | F.col("_hi").isNull() | (F.col("_lo") < F.col("_hi"))).select(
        *by,
        "_lo",
        "_hi",
        *payload,
        F.explode(
            F.sequence(
                F.coalesce(utc_date(F.col("_lo")), F.col("_first_day")),
                F.coalesce(utc_date(F.col("_hi")), F.col("_last_day")),
            )
        ).alias("_day"),
    )
    keyed = rows.join(_maybe_broadcast(bounds), by, "left").withColumn(
        "_day",
        F.least(F.greatest(utc_date(F.col(row_time)), F.col("_first_day")), F.col("_last_day")),
    )
    iv = intervals.select(*[F.col(c).alias("_iv_" + c) for c in intervals.columns])
    cond = [keyed[c] == iv["_iv_" + c] for c in by] + [
        keyed["_day"] == iv["_iv__day"],
        iv["_iv__lo"].isNull() | (iv["_iv__lo"] <= keyed[row_time]),
        iv["_iv__hi"].isNull() | (keyed[row_time] < iv["_iv__hi"]),
    ]
    joined = keyed.join(_maybe_broadcast(iv), cond, "left")
    return joined.select(*rows.columns, *[F.col("_iv_" + p).alias(p) for p in payload])
