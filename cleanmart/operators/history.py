"""Validity periods, sessionization and rolling windows over daily data.

These operators expect at most a few rows per key and day, so window size is bounded by the date
range regardless of table size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count_if,
    date_add,
    datediff,
    element_at,
    get,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    posexplode,
    row_number,
    sort_array,
    struct,
    unix_date,
    when,
)


def snapshot_calendar(snapshots: DataFrame, day: str) -> DataFrame:
    """Return the distinct snapshot dates with ``position``, ``next_day`` and ``latest_day``.

    There is at most one row per calendar day, so the result is always small.
    """
    days = (
        snapshots.select(day)
        .distinct()
        .agg(sort_array(collect_list(day)).alias("days"))
    )
    return days.select("days", posexplode("days").alias("position", day)).select(
        day,
        "position",
        get("days", col("position") + 1).alias("next_day"),
        element_at("days", -1).alias("latest_day"),
    )


def build_validity_periods(
    snapshots: DataFrame, calendar: DataFrame, day: str
) -> DataFrame:
    """Merge distinct rows with the same values in consecutive snapshots into validity periods.

    Each period has the value columns, ``valid_from``, ``valid_to`` (the first snapshot without
    those values, or null if still current) and the calendar's ``latest_day``.
    """
    values = [name for name in snapshots.columns if name != day]
    island_id = col("position") - row_number().over(
        Window.partitionBy(*values).orderBy(day)
    )
    return (
        snapshots.join(broadcast(calendar), day)
        .withColumn("_run", island_id)
        .groupBy(*values, "_run", "latest_day")
        .agg(F.min(day).alias("valid_from"), max_by("next_day", day).alias("valid_to"))
        .drop("_run")
    )


def sessionize_days(
    daily: DataFrame, keys: Sequence[str], day: str, max_gap: int, *measures: Column
) -> DataFrame:
    """Group each key's days into sessions, splitting on gaps longer than ``max_gap`` days.

    Each session has a ``start_date``, an ``end_date``, a distinct ``days`` count and the measures.
    """
    key_window = Window.partitionBy(*keys).orderBy(day)
    gap = col("_gap")
    is_session_start = gap.isNull() | (gap > max_gap)
    return (
        daily.withColumn("_gap", datediff(day, lag(day).over(key_window)))
        .withColumn(
            "start_date", F.max(when(is_session_start, col(day))).over(key_window)
        )
        .groupBy(*keys, "start_date")
        .agg(
            F.max(day).alias("end_date"),
            count_if(~gap.eqNullSafe(0)).cast("int").alias("days"),
            *measures,
        )
    )


def rolling_totals(
    daily: DataFrame, group: str, member: str, day: str, measure: str, window_days: int
) -> DataFrame:
    """Compute ``day_total``, ``window_total`` and ``window_members`` per group and active day.

    The window covers the current day and the preceding ``window_days - 1``. The distinct member
    count is exact and needs no member sets: each member emits +1 on entering the window and -1 on
    leaving, and these deltas are summed per group and day, then accumulated in a running total.
    """
    row_date = col(day)
    member_window = Window.partitionBy(group, member).orderBy(day)
    was_in_window = datediff(row_date, lag(day).over(member_window)) <= window_days
    stays_in_window = datediff(lead(day).over(member_window), row_date) <= window_days
    entry_event = struct(row_date, col("_enters").alias("_step"), col(measure))
    exit_event = struct(
        when(col("_leaves"), date_add(row_date, window_days)).alias(day),
        lit(-1).alias("_step"),
        lit(None).cast(daily.schema[measure].dataType).alias(measure),
    )
    deltas = (
        daily.withColumns(
            {
                "_enters": when(was_in_window, 0).otherwise(1),
                "_leaves": when(stays_in_window, False).otherwise(True),
            }
        )
        .select(group, inline(array(entry_event, exit_event)))
        .filter(row_date.isNotNull())
        .groupBy(group, day)
        .agg(F.sum("_step").alias("_step"), F.sum(measure).alias("day_total"))
    )
    window = Window.partitionBy(group).orderBy(unix_date(day))
    return deltas.select(
        group,
        day,
        "day_total",
        F.sum("day_total")
        .over(window.rangeBetween(1 - window_days, 0))
        .alias("window_total"),
        F.sum("_step").over(window).alias("window_members"),
    ).filter(isnotnull("day_total"))
