"""Streams of user events: sessions, and users who fall silent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.streaming.memory import remembered, run_remembering, written

EVENTS = "event_id bigint, ts timestamp_ntz, user_id bigint"
SESSIONS = "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, events bigint"
SILENCES = "user_id bigint, silent_since timestamp_ntz, events bigint"


def _deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Event files in the order in which they came, one in each batch, without rows that lack time or user."""
    stream = spark.readStream.schema(EVENTS).option("maxFilesPerTrigger", 1).parquet(folder)
    return stream.where("ts IS NOT NULL AND user_id IS NOT NULL")


def _latest(batch: DataFrame, memory: DataFrame, remembered_at: str) -> tuple[Column, Column]:
    """The greatest time of all events before this batch, and of all up to its end."""
    before = memory.agg(F.max(remembered_at)).first()[0]
    now = batch.agg(F.max("ts")).first()[0]
    known = [t for t in (before, now) if t is not None]
    as_time = lambda t: F.lit(str(t) if t else None).cast("timestamp_ntz")
    return as_time(before), as_time(max(known, default=None))


def join_sessions(parts: DataFrame, gap: Column) -> DataFrame:
    """Sessions from events and parts of sessions: a part belongs to the session before
    it if it starts less than ``gap`` after that one's end."""
    in_order = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    end_before = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("session_start") < end_before + gap, 0).otherwise(1)
    numbered = parts.withColumn("opens", opens).withColumn("session", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_id", "session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("events").alias("events")).drop("session")


def streaming_user_sessions(spark: SparkSession, deliveries: str, folder: str, gap: str = "6 hours", patience: str = "36 hours") -> DataFrame:
    """Group each user's events into sessions while they arrive, whatever their order.

    An event more than ``patience`` older than the newest event of earlier deliveries is
    late: it is written to ``late`` and belongs to no session.  A session that no event in
    time can still join is finished and forgotten; others are remembered.  Returns the
    finished sessions and those that are still open."""
    gap_, patience_ = F.expr(f"INTERVAL {gap}"), F.expr(f"INTERVAL {patience}")
    memory = f"{SESSIONS}, newest timestamp_ntz"

    def step(batch: DataFrame, open_: DataFrame) -> dict[str, DataFrame]:
        before, newest = _latest(batch, open_, "newest")
        late = F.coalesce(F.col("ts") < before - patience_, F.lit(False))
        # copies and events of one moment are counted before the shuffle by user
        new = batch.where(~late).groupBy("user_id", "ts").agg(F.count("*").alias("events")).select(
            "user_id", F.col("ts").alias("session_start"), F.col("ts").alias("session_end"), "events")
        joined = join_sessions(new.union(open_.where("user_id IS NOT NULL").select(new.columns)), gap_)
        finished = F.col("session_end") + gap_ <= newest - patience_
        # a row without user keeps the newest time when no session is open
        clock = batch.sparkSession.range(1).select(*[F.lit(None).alias(c) for c in joined.columns], newest.alias("newest"))
        return {"sessions": joined.where(finished), "late": batch.where(late),
                "memory": joined.where(~finished).withColumn("newest", newest).union(clock)}

    run_remembering(_deliveries(spark, deliveries), step, folder, {"memory": memory})
    still_open = remembered(spark, folder, memory).where("user_id IS NOT NULL").drop("newest")
    return written(spark, folder, "sessions", SESSIONS).union(still_open)


def late_events(spark: SparkSession, folder: str) -> DataFrame:
    """The events that came too late for the sessions stored in ``folder``."""
    return written(spark, folder, "late", EVENTS)


def streaming_silent_users(spark: SparkSession, deliveries: str, folder: str, after: str = "48 hours") -> DataFrame:
    """Report users who send nothing for longer than ``after``, as soon as other users'
    events show that this time has passed.

    Events must arrive in order of their time.  One row per active user is remembered:
    the last event, and how many there were since the last silence."""
    after_ = F.expr(f"INTERVAL {after}")
    memory = "user_id bigint, ts timestamp_ntz, events bigint, newest timestamp_ntz"

    def step(batch: DataFrame, active: DataFrame) -> dict[str, DataFrame]:
        _, newest = _latest(batch, active, "newest")
        new = batch.groupBy("user_id", "ts").agg(F.count("*").alias("events"))
        seen = new.union(active.where("user_id IS NOT NULL").select(new.columns)).select(
            "user_id", F.col("ts").alias("session_start"), F.col("ts").alias("session_end"), "events")
        # an event exactly ``after`` later still prevents a silence
        runs = join_sessions(seen, after_ + F.expr("INTERVAL '0.000001' SECOND")).select("user_id", F.col("session_end").alias("ts"), "events")
        followed = F.lead("ts").over(Window.partitionBy("user_id").orderBy("ts")).isNotNull()
        runs = runs.withColumn("silent", followed | (newest > F.col("ts") + after_))
        clock = batch.sparkSession.range(1).select(*[F.lit(None).alias(c) for c in new.columns], newest.alias("newest"))
        return {"silences": runs.where("silent").select("user_id", F.col("ts").alias("silent_since"), "events"),
                "memory": runs.where("NOT silent").select("user_id", "ts", "events", newest.alias("newest")).union(clock)}

    run_remembering(_deliveries(spark, deliveries), step, folder, {"memory": memory})
    return written(spark, folder, "silences", SILENCES)
