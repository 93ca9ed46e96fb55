"""Trip analytics over the raw green and yellow trip tables.

Raw rows are used as delivered (copies counted) unless a job says otherwise.
Both services are brought to one layout by ``service_trips`` (pickup and
drop-off columns without the service prefix, plus a ``service`` column) and
unioned, so a question about both services is one aggregate over one union,
and Catalyst prunes each scan to the columns the question needs.

Zone lookups are broadcast after a size check; all aggregates combine map-side
first, so the pickup zone that holds a large share of trips costs one partial
row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.functions import (
    date_of, duration_seconds, nan_to_null, payment_type_code, payment_type_label)
from meterline.operators.predicates import filter_timestamp_range
from meterline.operators.relational import (
    concat_by_name, lookup_join, orphan_rows, rank_groups, top_k, two_role_join)
from meterline.schemas import dropoff_column, pickup_column
from meterline.session import fresh_dir
from meterline.sources.raw import read_trips, read_zones

SERVICES = ("green", "yellow")
# Location ids a trip refers to, by role.
LOCATION_ROLES = {"pickup": "PULocationID", "dropoff": "DOLocationID"}
ROUTE = list(LOCATION_ROLES.values())


def service_trips(raw: DataFrame, service: str, columns: Sequence[str] = ()) -> DataFrame:
    """Raw trips of one service with a ``service`` column and the pickup and
    drop-off times under the names ``pickup_datetime``/``dropoff_datetime``."""
    return raw.select(
        F.lit(service).alias("service"),
        F.col(pickup_column(service)).alias("pickup_datetime"),
        F.col(dropoff_column(service)).alias("dropoff_datetime"),
        *[F.col(c) for c in columns])


def both_services(green: DataFrame, yellow: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    return service_trips(green, "green", columns).unionByName(service_trips(yellow, "yellow", columns))


def _both(spark: SparkSession, base: str, columns: Sequence[str] = ()) -> DataFrame:
    return both_services(read_trips(spark, base, "green"), read_trips(spark, base, "yellow"), columns)


# --- revenue and volume reports ------------------------------------------------

def daily_borough_revenue(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue per (service, pickup borough, pickup date); NULL or
    unknown pickup ids drop out in the join."""
    joined = lookup_join(trips, zones, "PULocationID", "LocationID", columns=["LocationID", "Borough"])
    return joined.groupBy("service", "Borough", date_of("pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_amount"))


def zone_pair_trip_counts(trips: DataFrame) -> DataFrame:
    """Trips per (service, pickup id, drop-off id); NULL ids are a value."""
    return trips.groupBy("service", "PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("trips"))


def hourly_pickup_profile(trips: DataFrame) -> DataFrame:
    """Trips and mean total per (service, weekday 1=Monday..7=Sunday, hour)."""
    ts = F.col("pickup_datetime")
    return (trips.where(ts.isNotNull())
            .groupBy("service", (F.weekday(ts) + 1).alias("weekday"), F.hour(ts).alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips"), F.avg("total_amount").alias("avg_total")))


def monthly_zone_revenue(trips: DataFrame) -> DataFrame:
    """Monthly revenue and trip figures per (service, pickup zone id)."""
    return trips.groupBy(
        "service", F.col("PULocationID").alias("pickup_zone_id"),
        F.trunc("pickup_datetime", "month").alias("revenue_month"),
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("fare_amount").alias("fare"), F.sum("tip_amount").alias("tips"),
        F.sum("total_amount").alias("total"),
        F.avg("passenger_count").alias("avg_passengers"),
        F.avg(nan_to_null("trip_distance")).alias("avg_distance"))


def revenue_subtotals(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue per (service, pickup borough, month), with all subtotals.

    A column left out of a subtotal is NULL and its flag is true, which tells it from a
    group whose value is NULL.  Trips are counted per zone id first, so the eight levels
    are built from those few rows and not from the trips."""
    zone_months = trips.groupBy("service", "PULocationID", F.to_date(F.trunc("pickup_datetime", "month")).alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum(nan_to_null("total_amount")).alias("total_amount"))
    named = lookup_join(zone_months, zones, "PULocationID", "LocationID", how="left", columns=["LocationID", "Borough"])
    levels = named.withColumnRenamed("Borough", "borough").cube("service", "borough", "pickup_month").agg(
        *[(F.grouping(c) == 1).alias(flag) for c, flag in
          (("service", "all_services"), ("borough", "all_boroughs"), ("pickup_month", "all_months"))],
        F.sum("trips").alias("trips"), F.sum("total_amount").alias("total_amount"))
    return levels.where("trips IS NOT NULL")


def payment_type_summary(trips: DataFrame) -> DataFrame:
    """Trips and revenue per (service, payment code) with its description;
    a missing code is 0."""
    code = payment_type_code("payment_type")
    return (trips.groupBy("service", code.alias("payment_type"))
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_amount"))
            .select("service", "payment_type",
                    payment_type_label("payment_type").alias("payment_type_description"),
                    "trips", "total_amount"))


# --- approximate and statistical summaries -------------------------------------

def approx_distinct_pickup_zones_per_day(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct pickup zones per (service, pickup date), by
    HyperLogLog++ sketches merged across tasks (relative error ``rsd``)."""
    return (trips.where(F.col("pickup_datetime").isNotNull())
            .groupBy("service", date_of("pickup_datetime").alias("pickup_date"))
            .agg(F.approx_count_distinct("PULocationID", rsd).alias("distinct_zones")))


def fare_quantiles_per_month(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile fare per (service, pickup month).

    Greenwald-Khanna summaries merged across tasks; the rank error is at most
    n / accuracy, far inside 1% of n.  ``n`` is exact.
    """
    fare = nan_to_null("fare_amount")
    q = F.percentile_approx(fare, [0.5, 0.9, 0.99], accuracy)
    return (trips.where(F.col("pickup_datetime").isNotNull() & fare.isNotNull())
            .groupBy("service", F.trunc("pickup_datetime", "month").alias("pickup_month"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("service", "pickup_month", "n",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def approx_top_pickup_zones(trips: DataFrame, share: float = 0.0075) -> DataFrame:
    """Heavy-hitter pickup zones: zones holding at least ``share`` of their
    service's rows.

    Counts are exact: the per-zone count combines map-side, so the shuffle
    carries one row per (task, service, zone) however skewed the zones are.
    The default share sits between the 0.5% a reported zone must exceed and
    the 1% at which it must be reported.
    """
    per_zone = trips.groupBy("service", "PULocationID").agg(F.count(F.lit(1)).alias("est_trips"))
    # one row per zone is left, the NULL zone included, so the totals cost no second read
    rows = F.sum("est_trips").over(Window.partitionBy("service"))
    return (per_zone.withColumn("_rows", rows)
            .where(F.col("PULocationID").isNotNull() & (F.col("est_trips") >= F.col("_rows") * share))
            .select("service", "PULocationID", "est_trips"))


def fare_distance_fit(trips: DataFrame) -> DataFrame:
    """Least-squares line fare = intercept + slope * distance per service,
    over rows with positive fare and distance (NULL and NaN excluded)."""
    fare, dist = nan_to_null("fare_amount"), nan_to_null("trip_distance")
    kept = trips.where((fare > 0) & (dist > 0)).select("service", fare.alias("y"), dist.alias("x"))
    return kept.groupBy("service").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_r2("y", "x").alias("r2"))


# --- data profiling -------------------------------------------------------------

def duplicate_trip_rows(raw: DataFrame, service: str) -> DataFrame:
    """Row counts that show repetition in one service's raw table: all rows,
    distinct whole rows, rows with a vendor, and distinct (vendor, pickup).

    Whole rows are grouped once (map-side combining removes copies early);
    every figure is then one aggregate over that grouped table.
    """
    pickup = pickup_column(service)
    grouped = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    keyed = F.col("VendorID").isNotNull()
    return grouped.agg(
        F.lit(service).alias("service"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("trip_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.coalesce(F.sum(F.when(keyed, F.col("_n"))), F.lit(0)).cast("bigint").alias("keyed_rows"),
        F.count_distinct(F.when(keyed, F.struct("VendorID", pickup))).cast("bigint").alias("distinct_keys"))


def late_trip_rows(trips: DataFrame) -> DataFrame:
    """Per (service, monthly file): rows, rows whose pickup lies in another
    month than the file's, and rows without pickup."""
    month_text = F.regexp_extract("source_file", r"_(\d{4}-\d{2})\.", 1)
    file_month = F.try_to_date(F.concat(month_text, F.lit("-01")), "yyyy-MM-dd")
    ts = F.col("pickup_datetime")
    off = ts.isNotNull() & (F.trunc(ts, "month") != file_month)
    return trips.groupBy("service", "source_file").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.coalesce(off, ts.isNotNull())).alias("off_month"),
        F.count_if(ts.isNull()).alias("null_pickup"))


def orphan_trip_locations(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips per (service, role, location id) whose non-NULL id has no zone."""
    pairs = trips.groupBy("service", *LOCATION_ROLES.values()).agg(F.count(F.lit(1)).alias("n"))
    roles = F.explode(F.array(*[
        F.struct(F.lit(role).alias("role"), F.col(col).alias("location_id"))
        for role, col in LOCATION_ROLES.items()])).alias("_r")
    counts = (pairs.select("service", roles, "n").groupBy("service", "_r.role", "_r.location_id")
              .agg(F.sum("n").cast("bigint").alias("trips")))
    return orphan_rows(counts, zones, "location_id", "LocationID").select("service", "role", "location_id", "trips")


def trip_condition_counts(raw: DataFrame) -> DataFrame:
    """Rows, zero-passenger rows and zero-distance rows in one pass
    (-0.0 is zero; NULL and NaN are not)."""
    return raw.agg(
        F.count(F.lit(1)).alias("trip_rows"),
        F.count_if(F.col("passenger_count") == 0).alias("zero_passengers"),
        F.count_if(F.col("trip_distance") == 0).alias("zero_distance"))


def forbidden_values_check(trips: DataFrame) -> DataFrame:
    """Per (service, rule): rows with zero passengers, zero distance (NaN and
    NULL are not zero) or a forbidden vendor code; 'fail' when any."""
    rules = {
        "zero_passengers": F.col("passenger_count") == 0,
        "zero_distance": F.col("trip_distance") == 0,
        "vendor_3_or_4": F.col("VendorID").isin(3, 4),
    }
    counts = trips.groupBy("service").agg(*[F.count_if(p).alias(n) for n, p in rules.items()])
    stacked = counts.select("service", F.explode(F.array(*[
        F.struct(F.lit(n).alias("rule"), F.col(n).alias("failures")) for n in rules])).alias("_r"))
    return stacked.select("service", "_r.rule", "_r.failures",
                          F.when(F.col("_r.failures") == 0, "pass").otherwise("fail").alias("status"))


# Bounds of a plausible trip for speed figures.
MAX_SPEED_MPH = 100.0
MAX_TRIP_HOURS = 6.0


def trip_speed_profile(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Average speed per (service, pickup borough, pickup hour): total miles
    over total meter hours of plausible trips (positive distance and time, at
    most six hours, at most 100 mph), with the trip count and median speed.

    Slow hours per borough show congestion; the ratio of sums weights long
    trips by their length, as a traffic speed should.
    """
    secs = duration_seconds("pickup_datetime", "dropoff_datetime")
    dist = nan_to_null("trip_distance")
    kept = trips.withColumn("_secs", secs).withColumn("_miles", dist).where(
        (F.col("_secs") > 0) & (F.col("_secs") <= MAX_TRIP_HOURS * 3600) & (F.col("_miles") > 0)
        & (F.col("_miles") * 3600 / F.col("_secs") <= MAX_SPEED_MPH))
    joined = lookup_join(kept, zones, "PULocationID", "LocationID", columns=["LocationID", "Borough"])
    speed = F.col("_miles") * 3600 / F.col("_secs")
    return joined.groupBy("service", "Borough", F.hour("pickup_datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        (F.sum("_miles") * 3600 / F.sum("_secs")).alias("avg_mph"),
        F.percentile_approx(speed, 0.5, 10_000).alias("median_mph"))


def borough_flow_matrix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue between pickup and drop-off boroughs per service and
    month; trips with an id missing from the lookup drop out."""
    joined = two_role_join(trips, zones, LOCATION_ROLES, "LocationID", columns=["Borough"])
    return joined.groupBy(
        "service", F.trunc("pickup_datetime", "month").alias("month"),
        F.col("pickup_Borough").alias("pickup_borough"), F.col("dropoff_Borough").alias("dropoff_borough"),
    ).agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_amount"))


def service_share_by_zone(green: DataFrame, yellow: DataFrame, fhv: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips of the three services per pickup zone and month, and the share of
    for-hire vehicles.  Ids without a zone and the NULL id stay."""
    starts = [("yellow", yellow, "tpep_pickup_datetime", "PULocationID"), ("green", green, "lpep_pickup_datetime", "PULocationID"),
              ("fhv", fhv, "pickup_datetime", "PUlocationID")]
    rows = concat_by_name([t.where(F.col(at).isNotNull()).select(
        F.lit(s).alias("service"), F.col(zone).alias("location_id"), F.trunc(at, "month").alias("pickup_month")) for s, t, at, zone in starts])
    counts = rows.groupBy("location_id", "pickup_month").agg(
        *[F.count_if(F.col("service") == s).alias(f"{s}_trips") for s, *_ in starts], F.count("*").alias("all_trips"))
    named = zones.select(F.col("LocationID").alias("location_id"), F.col("Borough").alias("borough"), F.col("Zone").alias("zone"))
    return counts.join(named, "location_id", "left").select(
        "location_id", "pickup_month", "borough", "zone", "yellow_trips", "green_trips", "fhv_trips",
        (F.col("fhv_trips") / F.col("all_trips")).alias("fhv_share"))


def usual_route_fares(trips: DataFrame, least: int = 20) -> DataFrame:
    """The median fare of each route (pickup and drop-off zone) with at least ``least`` fares above 0.

    It is a fare that occurs: the smallest that at least half of the route's rows don't
    exceed.  Equal fares are counted first, so a window holds a route's different fares
    and never its trips."""
    fares = _paid_trips(trips).groupBy(*ROUTE, "fare_amount").agg(F.count(F.lit(1)).alias("n"))
    route = Window.partitionBy(*ROUTE)
    so_far = route.orderBy("fare_amount").rowsBetween(Window.unboundedPreceding, 0)
    counted = fares.select(*ROUTE, "fare_amount", F.sum("n").over(so_far).alias("reached"), F.sum("n").over(route).alias("route_trips"))
    return (counted.where((F.col("route_trips") >= least) & (2 * F.col("reached") >= F.col("route_trips")))
            .groupBy(*ROUTE, "route_trips").agg(F.min("fare_amount").alias("usual_fare")))


def route_fare_outliers(trips: DataFrame, usual: DataFrame, times: float = 4.0) -> DataFrame:
    """Trips that cost more than ``times`` the usual fare of their route, copies kept.

    ``usual`` comes from ``usual_route_fares``: a row per route, which Spark broadcasts
    if its stored size allows, so that the trips need no shuffle."""
    return _paid_trips(trips).join(usual, ROUTE).where(F.col("fare_amount") > times * F.col("usual_fare")).select(
        "service", "pickup_datetime", *ROUTE, "trip_distance", "fare_amount", "usual_fare", "route_trips", "source_file")


def _paid_trips(trips: DataFrame) -> DataFrame:
    """Trips with both zones and a fare above 0; NaN is no fare."""
    return trips.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull() & (nan_to_null("fare_amount") > 0))


# --- questions about green trips ------------------------------------------------

def trips_within_day(green: DataFrame, day: str) -> DataFrame:
    """Trips with pickup at or after the day's midnight and drop-off at or
    before 23:59:59 of the same day (exactly these two bounds)."""
    within = filter_timestamp_range(green, "lpep_pickup_datetime", f"{day} 00:00:00",
                                    "lpep_dropoff_datetime", f"{day} 23:59:59")
    return within.agg(F.count(F.lit(1)).alias("trips"))


def daily_max_duration(green: DataFrame) -> DataFrame:
    """Longest trip duration in seconds per pickup date (NULL date included)."""
    return green.groupBy(date_of("lpep_pickup_datetime").alias("pickup_date")).agg(
        F.max(duration_seconds("lpep_pickup_datetime", "lpep_dropoff_datetime")).alias("max_duration_seconds"))


def longest_trip_day(green: DataFrame) -> DataFrame:
    """The pickup date of the longest trip; ties go to the earliest date."""
    per_day = daily_max_duration(green).where(F.col("max_duration_seconds").isNotNull())
    return top_k(per_day, "max_duration_seconds", 1, tie_break=["pickup_date"])


def daily_longest_trip_ranked(green: DataFrame) -> DataFrame:
    """Every pickup date's longest duration, numbered from the longest.

    The numbering window has no partition; it runs over the per-date result,
    which has one row per calendar day."""
    ranked = rank_groups(daily_max_duration(green), "max_duration_seconds", tie_break=["pickup_date"])
    return ranked.select("pickup_date", "max_duration_seconds", F.col("rn").cast("int"))


def boroughs_over_revenue(green: DataFrame, zones: DataFrame, day: str, x: float) -> DataFrame:
    """Pickup boroughs whose trips of the day sum to more than x, leaving out
    only trips with both ends in the 'Unknown' borough."""
    joined = two_role_join(green, zones, {"pickup": "PULocationID", "dropoff": "DOLocationID"},
                           "LocationID", columns=["Borough"])
    kept = joined.where((date_of("lpep_pickup_datetime") == F.lit(day).cast("date"))
                        & ((F.col("pickup_Borough") != "Unknown") | (F.col("dropoff_Borough") != "Unknown")))
    sums = kept.groupBy(F.col("pickup_Borough").alias("Borough")).agg(F.sum("total_amount").alias("total_amount"))
    return sums.where(F.col("total_amount") > x)


def top_tip_dropoff_zone(green: DataFrame, zones: DataFrame, pickup_zone: str | Column,
                         first: str, last: str) -> DataFrame:
    """The drop-off zone name with the largest single tip among trips from a
    pickup zone (every id with that name) over an inclusive date range."""
    joined = two_role_join(green, zones, {"pickup": "PULocationID", "dropoff": "DOLocationID"},
                           "LocationID", columns=["Zone"])
    day = date_of("lpep_pickup_datetime")
    kept = joined.where((F.col("pickup_Zone") == pickup_zone)
                        & day.between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    per_zone = kept.groupBy(F.col("dropoff_Zone").alias("dropoff_zone")).agg(F.max("tip_amount").alias("max_tip"))
    return top_k(per_zone, "max_tip", 1, tie_break=["dropoff_zone"])


def zero_fare_count(green: DataFrame) -> DataFrame:
    """Trips with a fare of exactly zero (-0.0 included, NULL not)."""
    return green.agg(F.count_if(F.col("fare_amount") == 0).alias("trips"))


def distinct_pickup_locations(green: DataFrame, lo: str, hi: str) -> DataFrame:
    """Distinct pickup ids with lo <= pickup <= hi, bounds read as timestamps
    (a date-only bound means that day's midnight)."""
    pickup = "lpep_pickup_datetime"
    return filter_timestamp_range(green, pickup, lo, pickup, hi).select("PULocationID").distinct()


def trips_with_zones(green: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips with borough, zone and service zone of both ends; trips with a
    NULL or unknown id at either end drop out."""
    joined = two_role_join(green, zones, {"pickup": "PULocationID", "dropoff": "DOLocationID"}, "LocationID")
    lookups = [f"{role}_{c}" for role in ("pickup", "dropoff") for c in ("Borough", "Zone", "service_zone")]
    return joined.select(
        "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", "DOLocationID",
        "tip_amount", "total_amount", *[F.col(c).alias(c.lower()) for c in lookups])


def trips_concat_by_name(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Green and yellow rows in one table, columns matched by name; a column
    of only one service is NULL for the other's rows."""
    tagged = [df.drop("source_file").select(F.lit(s).alias("service"), "*")
              for s, df in (("green", green), ("yellow", yellow))]
    return concat_by_name(tagged)


# --- jobs over the raw tables -----------------------------------------------------

def daily_borough_revenue_job(spark: SparkSession, base: str) -> DataFrame:
    return daily_borough_revenue(_both(spark, base, ["PULocationID", "total_amount"]), read_zones(spark, base))


def zone_pair_trip_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return zone_pair_trip_counts(_both(spark, base, ["PULocationID", "DOLocationID"]))


def hourly_pickup_profile_job(spark: SparkSession, base: str) -> DataFrame:
    return hourly_pickup_profile(_both(spark, base, ["total_amount"]))


def monthly_zone_revenue_job(spark: SparkSession, base: str) -> DataFrame:
    cols = ["PULocationID", "fare_amount", "tip_amount", "total_amount", "passenger_count", "trip_distance"]
    return monthly_zone_revenue(_both(spark, base, cols))


def payment_type_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return payment_type_summary(_both(spark, base, ["payment_type", "total_amount"]))


def approx_distinct_pickup_zones_per_day_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_distinct_pickup_zones_per_day(_both(spark, base, ["PULocationID"]))


def fare_quantiles_per_month_job(spark: SparkSession, base: str) -> DataFrame:
    return fare_quantiles_per_month(_both(spark, base, ["fare_amount"]))


def approx_top_pickup_zones_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_top_pickup_zones(_both(spark, base, ["PULocationID"]))


def fare_distance_fit_job(spark: SparkSession, base: str) -> DataFrame:
    return fare_distance_fit(_both(spark, base, ["fare_amount", "trip_distance"]))


def duplicate_trip_rows_job(spark: SparkSession, base: str) -> DataFrame:
    return duplicate_trip_rows(read_trips(spark, base, "green"), "green").unionByName(
        duplicate_trip_rows(read_trips(spark, base, "yellow"), "yellow"))


def late_trip_rows_job(spark: SparkSession, base: str) -> DataFrame:
    return late_trip_rows(_both(spark, base, ["source_file"]))


def orphan_trip_locations_job(spark: SparkSession, base: str) -> DataFrame:
    return orphan_trip_locations(_both(spark, base, ["PULocationID", "DOLocationID"]), read_zones(spark, base))


def trip_condition_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return trip_condition_counts(read_trips(spark, base, "green"))


def forbidden_values_check_job(spark: SparkSession, base: str) -> DataFrame:
    return forbidden_values_check(_both(spark, base, ["passenger_count", "trip_distance", "VendorID"]))


def trip_speed_profile_job(spark: SparkSession, base: str) -> DataFrame:
    return trip_speed_profile(_both(spark, base, ["PULocationID", "trip_distance"]), read_zones(spark, base))


def borough_flow_matrix_job(spark: SparkSession, base: str) -> DataFrame:
    return borough_flow_matrix(_both(spark, base, ["PULocationID", "DOLocationID", "total_amount"]),
                               read_zones(spark, base))


def trips_within_day_job(spark: SparkSession, base: str) -> DataFrame:
    return trips_within_day(read_trips(spark, base, "green"), "2023-09-18")


def longest_trip_day_job(spark: SparkSession, base: str) -> DataFrame:
    return longest_trip_day(read_trips(spark, base, "green"))


def daily_longest_trip_ranked_job(spark: SparkSession, base: str) -> DataFrame:
    return daily_longest_trip_ranked(read_trips(spark, base, "green"))


def boroughs_over_revenue_job(spark: SparkSession, base: str) -> DataFrame:
    return boroughs_over_revenue(read_trips(spark, base, "green"), read_zones(spark, base), "2023-09-18", 50000)


def zone_name_of(zones: DataFrame, location_id: int) -> Column:
    """The Zone name of one location id, as a scalar subquery column."""
    return zones.where(F.col("LocationID") == location_id).select("Zone").scalar()


def top_tip_dropoff_zone_job(spark: SparkSession, base: str) -> DataFrame:
    zones = read_zones(spark, base)
    return top_tip_dropoff_zone(read_trips(spark, base, "green"), zones, zone_name_of(zones, 161),
                                "2023-09-01", "2023-09-30")


def zero_fare_count_job(spark: SparkSession, base: str) -> DataFrame:
    return zero_fare_count(read_trips(spark, base, "green"))


def distinct_pickup_locations_job(spark: SparkSession, base: str) -> DataFrame:
    return distinct_pickup_locations(read_trips(spark, base, "green"), "2023-06-01", "2023-06-30")


def trips_with_zones_job(spark: SparkSession, base: str) -> DataFrame:
    return trips_with_zones(read_trips(spark, base, "green"), read_zones(spark, base))


def trips_concat_by_name_job(spark: SparkSession, base: str) -> DataFrame:
    return trips_concat_by_name(read_trips(spark, base, "green"), read_trips(spark, base, "yellow"))


def service_share_by_zone_job(spark: SparkSession, base: str) -> DataFrame:
    return service_share_by_zone(*[read_trips(spark, base, s) for s in ("green", "yellow", "fhv")], read_zones(spark, base))


def revenue_subtotals_job(spark: SparkSession, base: str) -> DataFrame:
    return revenue_subtotals(_both(spark, base, ["PULocationID", "total_amount"]), read_zones(spark, base))


def route_fare_outliers_job(spark: SparkSession, base: str) -> DataFrame:
    """Trips far dearer than usual on their route; the usual fares are stored first."""
    usual = fresh_dir(spark, "usual_route_fares")
    usual_route_fares(_both(spark, base, [*ROUTE, "fare_amount"])).write.parquet(usual)
    return route_fare_outliers(_both(spark, base, [*ROUTE, "trip_distance", "fare_amount", "source_file"]), spark.read.parquet(usual))
