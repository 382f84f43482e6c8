"""Estimation run history folded from status events.

An ``In Progress`` event opens a run whose id is that event's id. Any other
event (``Success``, ``Failed``) sets the status, message and completion time of
the latest run opened so far for the same quarter, even if it was already
closed; with no open run it does nothing. Events are ordered by ``ts``, then
``event_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START = "In Progress"
SUCCESS = "Success"
RUN_COLUMNS = ["id", "quarter", "status", "message", "started_at", "completed_at"]


def assign_runs(events: DataFrame, by: str = "quarter") -> DataFrame:
    """Tags each event with ``run_id``: the id of the latest start at or before it with the same ``by``."""
    w = Window.partitionBy(by).orderBy("ts", "event_id").rowsBetween(Window.unboundedPreceding, 0)
    is_start = F.col("status") == F.lit(START)
    return events.withColumn("run_id", F.last(F.when(is_start, F.col("event_id")), ignorenulls=True).over(w))


def run_history(events: DataFrame, by: str = "quarter") -> DataFrame:
    """One row per opened run: its start, and its last status change.

    A status change concerns the latest run of its quarter, or of its archive
    with ``by="archive_key"``, where several archives of a quarter run at once.
    """
    tagged = assign_runs(events, by).where(F.col("run_id").isNotNull())
    is_start = F.col("event_id") == F.col("run_id")
    last = F.max_by(F.struct("status", "message", "ts", is_start.alias("opening")), F.struct("ts", "event_id"))
    runs = tagged.groupBy("quarter", "run_id").agg(
        last.alias("l"), F.max(F.when(is_start, F.col("ts"))).alias("started_at")
    )
    return runs.select(
        F.col("run_id").alias("id"),
        "quarter",
        F.col("l.status").alias("status"),
        F.col("l.message").alias("message"),
        "started_at",
        F.when(~F.col("l.opening"), F.col("l.ts")).alias("completed_at"),
    )


def latest_run_per_quarter(runs: DataFrame) -> DataFrame:
    """Per quarter, the most recently started run (ties to the greater id) and the number of runs."""
    w = Window.partitionBy("quarter").orderBy(F.col("started_at").desc(), F.col("id").desc())
    counted = runs.withColumn("runs", F.count(F.lit(1)).over(Window.partitionBy("quarter")))
    top = counted.withColumn("_p", F.row_number().over(w)).where(F.col("_p") == 1)
    return top.select("quarter", "id", "status", "message", "started_at", "completed_at", "runs")


def interrupted_runs(runs: DataFrame) -> DataFrame:
    """Runs never closed, with how many runs of the same quarter started after them."""
    w = Window.partitionBy("quarter").orderBy(F.col("started_at").desc(), F.col("id").desc())
    ranked = runs.withColumn("later_runs", (F.row_number().over(w) - 1).cast("long"))
    return ranked.where(F.col("completed_at").isNull()).select("id", "quarter", "started_at", "later_runs")


def last_status_per_archive(events: DataFrame) -> DataFrame:
    """Per archive key, its last event's status and its number of events."""
    e = events.where(F.col("archive_key").isNotNull())
    return e.groupBy("archive_key").agg(
        F.max_by("status", F.struct("ts", "event_id")).alias("last_status"),
        F.count(F.lit(1)).alias("events"),
    )
