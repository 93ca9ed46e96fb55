"""Questions about what came before, and what goes on at the same time.

Both are answered with running values over sorted events instead of joins by range.
A busy user or zone is first cut into days or quarter-hours, whose short summaries
then carry the running value from one to the next, so no task sorts all its events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.sources.raw import read_table

QUARTER = "15 minutes"


# --- the latest earlier event of another type --------------------------------------

def _latest(at: Column, kind: Column, other_at: Column, other_kind: Column) -> Column:
    """The latest type seen and when, and the latest one besides it (null if there is none)."""
    return F.struct(at.alias("at"), kind.alias("kind"), other_at.alias("other_at"), other_kind.alias("other_kind"))


def _followed_by(older: Column, newer: Column) -> Column:
    """What is latest after both; either may be null."""
    same = older["kind"] == newer["kind"]
    other_at = F.when(same, older["other_at"]).otherwise(older["at"])
    other_kind = F.when(same, older["other_kind"]).otherwise(older["kind"])
    filled = F.when(newer["other_kind"].isNotNull(), newer).otherwise(_latest(newer["at"], newer["kind"], other_at, other_kind))
    return F.when(newer.isNull(), older).when(older.isNull(), newer).otherwise(filled)


def _with_before(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Add ``before``: what is latest over all earlier rows of the same keys, from their ``latest``."""
    window = Window.partitionBy(*keys).orderBy(order)
    previous, now = F.col("previous"), F.col("latest")
    one_type_goes_on = now["other_kind"].isNull() & previous["other_kind"].isNull() & (now["kind"] == previous["kind"])
    # a run of rows with one and the same type knows the row before it; nothing older matters
    rows = rows.withColumn("previous", F.lag("latest").over(window)).withColumn("run_after", F.when(~one_type_goes_on, previous))
    earlier = F.last("run_after", ignorenulls=True).over(window.rowsBetween(Window.unboundedPreceding, -1))
    return rows.withColumn("earlier", earlier).withColumn("before", _followed_by(F.col("earlier"), previous)).drop(
        "previous", "run_after", "earlier")


def event_lead_ups(events: DataFrame) -> DataFrame:
    """Every event with the type and time of the same user's latest earlier event of another type.

    Events at the same time do not precede each other; if several types share the
    time, the first in code-point order is taken.  Events without time, user or type
    have no lead-up and are none."""
    known = events.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull() & F.col("event_type").isNotNull())
    kinds = F.array_sort(F.collect_set("event_type"))
    moments = known.groupBy("user_id", F.to_date("ts").alias("day"), "ts").agg(kinds.alias("kinds")).select(
        "user_id", "day", "ts", _latest(F.col("ts"), F.get("kinds", F.lit(0)), F.when(F.size("kinds") > 1, F.col("ts")),
                                        F.get("kinds", F.lit(1))).alias("latest"))
    within = _with_before(moments, ["user_id", "day"], "ts")
    days = within.groupBy("user_id", "day").agg(F.max_by(_followed_by(F.col("before"), F.col("latest")), "ts").alias("latest"))
    days = _with_before(days, ["user_id"], "day").select("user_id", "day", F.col("before").alias("days_before"))
    seen = within.join(days, ["user_id", "day"]).select(
        F.col("user_id").alias("_user"), F.col("ts").alias("_ts"), _followed_by(F.col("days_before"), F.col("before")).alias("seen"))
    joined = events.join(seen, (F.col("user_id") == F.col("_user")) & (F.col("ts") == F.col("_ts")), "left")
    same = F.col("seen.kind") == F.col("event_type")
    lead = lambda own, other: F.when(F.col("event_type").isNotNull(), F.when(same, F.col(f"seen.{other}")).otherwise(F.col(f"seen.{own}")))
    return joined.select(*events.columns, lead("kind", "other_kind").alias("prev_event_type"), lead("at", "other_at").alias("prev_ts"))


# --- how many at once ------------------------------------------------------------

def under_way(spans: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """How many spans of a key are under way in each quarter-hour (``cars``), and the
    most at one instant (``peak_cars``).  A span includes its start and not its end;
    one without both, or that does not end after its start, is never under way.

    Starts count +1 and ends -1.  Their sums by quarter-hour tell how many are under
    way when the next one begins; the steps within one are then summed up by themselves."""
    real = spans.where(F.col(start) < F.col(end)).select(F.col(key).alias("key"), F.col(start).alias("a"), F.col(end).alias("b"))
    quarter = lambda ts: F.window(ts, QUARTER)["start"]
    # an end on the border belongs to the quarter-hour before it
    steps = real.select("key", F.explode(F.array(
        F.struct(F.col("a").alias("at"), quarter("a").alias("quarter"), F.lit(1).alias("step")),
        F.struct(F.col("b").alias("at"), quarter(F.col("b") - F.expr("INTERVAL '0.000001' SECOND")).alias("quarter"), F.lit(-1).alias("step")))).alias("s"))
    # the running sum takes in all steps of an instant at once, so an end makes room for a start
    running = F.sum("step").over(Window.partitionBy("key", "quarter").orderBy("at"))
    quarters = steps.select("key", "s.*").withColumn("level", running).groupBy("key", "quarter").agg(
        F.sum("step").alias("change"), F.count_if(F.col("step") == 1).alias("started"), F.greatest(F.max("level"), F.lit(0)).alias("highest"))
    in_order = Window.partitionBy("key").orderBy("quarter")
    quarters = quarters.withColumns({"after": F.sum("change").over(in_order), "next": F.lead("quarter").over(in_order)})
    # what is still under way fills the quarter-hours without steps that follow
    step = F.expr(f"INTERVAL {QUARTER}")
    last = F.when(F.col("after") > 0, F.col("next") - step).otherwise(F.col("quarter"))
    filled = quarters.select("*", F.posexplode(F.sequence("quarter", last, step)).alias("quiet", "quarter_start"))
    carried = F.col("after") - F.col("change")
    count = lambda busy: F.when(F.col("quiet") == 0, carried + F.col(busy)).otherwise(F.col("after"))
    return filled.select(F.col("key").alias(key), "quarter_start", count("started").alias("cars"), count("highest").alias("peak_cars"))


def event_lead_ups_job(spark: SparkSession, base: str) -> DataFrame:
    return event_lead_ups(read_table(spark, base, "events").select("event_id", "ts", "user_id", "event_type", "value"))


def cars_under_way_job(spark: SparkSession, base: str) -> DataFrame:
    """Cars of all three services under way per pickup zone and quarter-hour."""
    columns = {"green": ("PULocationID", "lpep_pickup_datetime", "lpep_dropoff_datetime"),
               "yellow": ("PULocationID", "tpep_pickup_datetime", "tpep_dropoff_datetime"),
               "fhv": ("PUlocationID", "pickup_datetime", "dropOff_datetime")}
    green, yellow, fhv = (read_table(spark, base, f"{service}_trips").select(
        *[F.col(c).alias(name) for c, name in zip(names, ("location_id", "picked_up", "dropped_off"))]) for service, names in columns.items())
    return under_way(green.union(yellow).union(fhv), "location_id", "picked_up", "dropped_off")
