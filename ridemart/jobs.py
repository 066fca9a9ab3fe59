"""Runnable jobs: each takes a session and the folder holding the raw feeds.

The folder holds one Parquet table per feed (``trips``, ``payments``,
``riders``, ``stations`` and, for archive ingest, ``feed_archives``), every
column text as delivered. Report jobs type the feeds and model the star in
one Spark application and return the report as a lazy DataFrame; refresh jobs
write the warehouse under a fresh folder in the session's checkpoint root and
return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridemart.model import BRONZE
from ridemart.operators import conform, dimensional
from ridemart.plans import answers, cleansing, comparison, erasure, landing, membership, operations, ingest, people, quality, rebalancing, refresh, reports, spending
from ridemart.plans.star import read_feeds, star_from_feeds, type_feeds
from ridemart.session import configure, new_run_folder
from ridemart.sources import archives
from ridemart.sources.tables import table_scan
from ridemart.streaming import activity, archives as stream_archives, trips as stream_trips


# ---------------------------------------------------------------- typing

def silver_trips(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Typed trips feed: day-first start and end times, integer rider id; every row kept."""
    return conform.silver_trips(read_feeds(spark, feeds_dir).trips)


def silver_payments(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Typed payments feed: integer ids, ISO payment date, amount as decimal(18,2); every row kept."""
    return conform.silver_payments(read_feeds(spark, feeds_dir).payments)


def silver_riders(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Typed riders feed: integer id, three ISO dates, membership flag; every row kept."""
    return conform.silver_riders(read_feeds(spark, feeds_dir).riders)


def silver_stations(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Typed stations feed: coordinates as 32-bit floats; every row kept."""
    return conform.silver_stations(read_feeds(spark, feeds_dir).stations)


# Types of the riders feed named column by column.
RIDER_TYPES = {
    "rider_id": "int", "birthday": "date", "account_start": "date", "account_end": "date",
    "is_member": "boolean", "first": "string", "last": "string", "address": "string",
}


def silver_riders_by_name(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Typed riders feed, converting columns named in a type mapping instead of by position."""
    return conform.cast_by_name(read_feeds(spark, feeds_dir).riders, RIDER_TYPES)


def trip_parse_rejects(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Raw trip values that typing turns into NULL, one row per row and column, for fixing the feed."""
    return conform.parse_rejects(read_feeds(spark, feeds_dir).trips, "trips",
                                 ["started_at", "ended_at", "rider_id"], "trip_id")


# ---------------------------------------------------------------- star schema

def dim_bikes(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Bike type dimension: the distinct exact bike type texts, numbered with NULL first."""
    return dimensional.dim_bikes(type_feeds(read_feeds(spark, feeds_dir)).trips)


def dim_dates(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Date dimension: every date of a trip start, trip end or payment, numbered with NULL first."""
    return star_from_feeds(spark, feeds_dir).dim_dates


def dim_times(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Minute-of-day dimension: every HH:mm of a trip start or end, numbered with NULL first."""
    return dimensional.dim_times(type_feeds(read_feeds(spark, feeds_dir)).trips)


def dim_riders(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rider dimension: the typed riders as delivered."""
    return type_feeds(read_feeds(spark, feeds_dir)).riders


def dim_stations(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Station dimension: the typed stations as delivered."""
    return type_feeds(read_feeds(spark, feeds_dir)).stations


def fact_trips(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Trip fact with bike, date and time keys, ride minutes and the rider's age."""
    return star_from_feeds(spark, feeds_dir).fact_trips


def fact_payments(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Payment fact with the payment date replaced by its date key."""
    return star_from_feeds(spark, feeds_dir).fact_payments


# ---------------------------------------------------------------- reports over the star

def duration_by_weekday(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Mean ride minutes by weekday of the start date."""
    return reports.duration_by_weekday(star_from_feeds(spark, feeds_dir))


def duration_by_hour(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Mean ride minutes by start hour."""
    return reports.duration_by_hour(star_from_feeds(spark, feeds_dir))


def duration_by_start_station(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Mean ride minutes by start station name."""
    return reports.duration_by_start_station(star_from_feeds(spark, feeds_dir))


def duration_by_end_station(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Mean ride minutes by end station name."""
    return reports.duration_by_end_station(star_from_feeds(spark, feeds_dir))


def duration_by_rider_age(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Mean ride minutes by the rider's age on the ride date."""
    return reports.duration_by_rider_age(star_from_feeds(spark, feeds_dir))


def duration_by_membership(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Mean ride minutes by the rider's current membership flag."""
    return reports.duration_by_membership(star_from_feeds(spark, feeds_dir))


def duration_by_bike_type(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Mean ride minutes by bike type."""
    return reports.duration_by_bike_type(star_from_feeds(spark, feeds_dir))


def spend_by_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Seasonal mean of monthly payment totals per calendar month."""
    return reports.spend_by_month(star_from_feeds(spark, feeds_dir))


def spend_by_quarter(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sum of the rounded seasonal monthly means per quarter."""
    return reports.spend_by_quarter(star_from_feeds(spark, feeds_dir))


def spend_by_year(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Total payments per year."""
    return reports.spend_by_year(star_from_feeds(spark, feeds_dir))


def spend_by_signup_age(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Total payments by the rider's age in calendar years at account start."""
    return reports.spend_by_signup_age(star_from_feeds(spark, feeds_dir))


def member_spend_by_ride_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per member and start month name: rides times lifetime payments."""
    return reports.member_spend_by_ride_month(star_from_feeds(spark, feeds_dir))


def member_spend_by_duration(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per member, month name and ride length: rides times lifetime payments."""
    return reports.member_spend_by_duration(star_from_feeds(spark, feeds_dir))


def member_spend_by_minutes(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """member_spend_by_duration regrouped by amount, summing the distinct ride lengths."""
    return reports.member_spend_by_minutes(star_from_feeds(spark, feeds_dir))


# ---------------------------------------------------------------- reports over the typed feeds

def payments_grand_total(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Control total: payment rows and the sum of all amounts."""
    return spending.payments_grand_total(type_feeds(read_feeds(spark, feeds_dir)).payments)


def rider_lifetime_spend(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per rider id: payment rows and lifetime amount."""
    return spending.rider_lifetime_spend(type_feeds(read_feeds(spark, feeds_dir)).payments)


def spend_by_calendar_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Actual payment total per calendar year and month."""
    return spending.spend_by_calendar_month(type_feeds(read_feeds(spark, feeds_dir)).payments)


def spend_by_calendar_quarter(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Actual payment total per calendar year and quarter."""
    return spending.spend_by_calendar_quarter(type_feeds(read_feeds(spark, feeds_dir)).payments)


def spend_per_member_by_signup_age(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Paying members, their payments and the mean per member by age at account start."""
    silver = type_feeds(read_feeds(spark, feeds_dir))
    return spending.spend_per_member_by_signup_age(silver.payments, silver.riders)


def member_spend_vs_ride_rate(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per member: rides, active months, rides per month and lifetime payments."""
    silver = type_feeds(read_feeds(spark, feeds_dir))
    return spending.member_spend_vs_ride_rate(silver.trips, silver.payments, silver.riders)


def member_spend_vs_monthly_minutes(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per member and calendar month: minutes ridden and amount paid."""
    silver = type_feeds(read_feeds(spark, feeds_dir))
    return spending.member_spend_vs_monthly_minutes(silver.trips, silver.payments, silver.riders)


# ---------------------------------------------------------------- refreshes (write under a new run folder)

def _warehouse_root(spark: SparkSession) -> str:
    return new_run_folder(spark, "warehouse")


def bronze_load(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Store the four feeds unchanged as bronze tables; returns the row count of each."""
    return refresh.bronze_load(read_feeds(spark, feeds_dir), _warehouse_root(spark))


def silver_refresh(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Type the four feeds into silver tables; returns the row count of each."""
    return refresh.silver_refresh(read_feeds(spark, feeds_dir), _warehouse_root(spark))


def gold_refresh(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Build and store the seven gold tables from the typed feeds; returns their row counts."""
    root = _warehouse_root(spark)
    refresh.silver_refresh(read_feeds(spark, feeds_dir), root)
    return refresh.gold_refresh(refresh.read_layer(spark, root, "silver"), root)


def warehouse_refresh(spark: SparkSession, feeds_dir: str, warehouse: str | None = None) -> DataFrame:
    """Reset all fifteen tables, then write bronze, silver and gold; returns every table's row count."""
    return refresh.warehouse_refresh(read_feeds(spark, feeds_dir), warehouse or _warehouse_root(spark))


def archive_warehouse_refresh(spark: SparkSession, feeds_dir: str, warehouse: str | None = None) -> DataFrame:
    """A warehouse refresh from the feeds and all uploaded zip archives; returns every table's row count."""
    archives = spark.read.parquet(f"{feeds_dir.rstrip('/')}/feed_archives.parquet")
    return refresh.archive_warehouse_refresh(read_feeds(spark, feeds_dir), archives, warehouse or _warehouse_root(spark))


def landing_refresh(spark: SparkSession, landing_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load the CSV files and zip archives that are new in a landing folder; returns every table's row count."""
    configure(spark)
    warehouse = warehouse or _warehouse_root(spark)
    landing.refresh_from_landing(spark, landing_dir, warehouse)
    return refresh.all_row_counts(spark, warehouse)


def warehouse_comparison(spark: SparkSession, feeds_dir: str, warehouse: str | None = None, other: str | None = None) -> DataFrame:
    """Rows removed from and added to each table between two warehouses; without names, one without and one with the uploaded archives."""
    if not warehouse:
        warehouse = _warehouse_root(spark)
        warehouse_refresh(spark, feeds_dir, warehouse)
    if not other:
        other = _warehouse_root(spark)
        archive_warehouse_refresh(spark, feeds_dir, other)
    return comparison.compare_warehouses(spark, warehouse, other)


def warehouse_key_audit(spark: SparkSession, feeds_dir: str, warehouse: str | None = None) -> DataFrame:
    """Missing, repeated and unmatched keys in the gold tables of a warehouse; without one named, of a new one from feeds and archives."""
    if not warehouse:
        warehouse = _warehouse_root(spark)
        archive_warehouse_refresh(spark, feeds_dir, warehouse)
    return comparison.audit_keys(spark, warehouse)


def warehouse_reports(spark: SparkSession, feeds_dir: str, warehouse: str | None = None) -> DataFrame:
    """All business reports from the gold tables of a warehouse; without one named, of a new one from the feeds."""
    if not warehouse:
        warehouse = _warehouse_root(spark)
        archive_warehouse_refresh(spark, feeds_dir, warehouse)
    return answers.store_reports(spark, warehouse)


def rider_data_erasure(spark: SparkSession, feeds_dir: str, warehouse: str | None = None) -> DataFrame:
    """Erase names, addresses and birthdays of riders gone before 2020 from a warehouse; without one named, from a new one."""
    if not warehouse:
        warehouse = _warehouse_root(spark)
        warehouse_refresh(spark, feeds_dir, warehouse)
    return erasure.erase_due_riders(spark, warehouse)


def _stored_star(spark: SparkSession, feeds_dir: str):
    """Gold tables refreshed from the typed feeds into a new folder, read back."""
    root = _warehouse_root(spark)
    refresh.gold_refresh(type_feeds(read_feeds(spark, feeds_dir)), root)
    return root, refresh.load_star(spark, root)


# ---------------------------------------------------------------- checks

def check_gold_schemas(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Schema check of each stored gold table against its declaration."""
    _, star = _stored_star(spark, feeds_dir)
    return quality.check_gold_schemas(spark, star.tables())


def check_report_row_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Row count of each business report against its expected count."""
    return quality.check_report_row_counts(star_from_feeds(spark, feeds_dir))


def check_start_hours_below_24(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every start hour of the by-hour report is a whole number below 24."""
    return quality.check_start_hours_below_24(star_from_feeds(spark, feeds_dir))


def check_age_bounds(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """No ride age below 5 and no age at account start above 150."""
    return quality.check_age_bounds(star_from_feeds(spark, feeds_dir))


def check_quarterly_total(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The quarterly payment figures add up to the control total."""
    return quality.check_quarterly_total(star_from_feeds(spark, feeds_dir))


def warehouse_checks(spark: SparkSession, feeds_dir: str, warehouse: str | None = None) -> DataFrame:
    """All gold and report checks of a warehouse in one table, failures included; without one named, of a new one from the feeds."""
    star = refresh.load_star(configure(spark), warehouse) if warehouse else _stored_star(spark, feeds_dir)[1]
    return quality.warehouse_checks(spark, star)


def check_layer_row_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Typing kept every row: silver tables and the payment fact match their feeds."""
    root = _warehouse_root(spark)
    refresh.warehouse_refresh(read_feeds(spark, feeds_dir), root)
    return quality.check_layer_row_counts(read_feeds(spark, feeds_dir), refresh.read_layer(spark, root, "silver"),
                                          table_scan(spark, root, "gold", "fact_payments"))


def check_duplicate_rider_ids(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rider ids held by several rider rows, with copies and distinct versions."""
    return quality.check_duplicate_rider_ids(type_feeds(read_feeds(spark, feeds_dir)).riders)


def orphan_trip_references(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Trips whose rider or station reference is missing or unknown, per reference."""
    silver = type_feeds(read_feeds(spark, feeds_dir))
    return quality.orphan_trip_references(silver.trips, silver.riders, silver.stations)


# ---------------------------------------------------------------- archives and streams

def _feed_files(feeds_dir: str, feed: str) -> str:
    """The path to stream a feed from, which may be one file or a folder of files; as a pattern, since a stream's plain path must be a folder."""
    return f"{feeds_dir.rstrip('/')}/{feed}.parque[t]"


def _archives(spark: SparkSession, feeds_dir: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(f"{feeds_dir.rstrip('/')}/feed_archives.parquet")


def zip_csv_ingest(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """CSV records of every readable uploaded trips archive, as text columns."""
    return archives.zip_csv_ingest(_archives(spark, feeds_dir), "trips", BRONZE["trips"].fieldNames())


def archive_bronze_load(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Unpack every uploaded archive into the bronze table of its feed; returns row counts."""
    return ingest.archive_bronze_load(_archives(spark, feeds_dir), _warehouse_root(spark))


def trip_feed_stream_ingest(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Type the trips feed as a stream into a silver table and return the table."""
    configure(spark)
    root = new_run_folder(spark, "trip-stream")
    return stream_trips.ingest_available_trips(spark, _feed_files(feeds_dir, "trips"), f"{root}/silver/trips", f"{root}/_checkpoint")


def live_daily_activity(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rides, active riders and minutes of each day, counted while the trips feed streams in; returns the stored report."""
    configure(spark)
    root = new_run_folder(spark, "activity")
    trips = stream_trips.trip_feed_stream(spark, _feed_files(feeds_dir, "trips"))
    activity.start_counting(trips, root, f"{root}/_checkpoint").awaitTermination()
    return activity.daily_activity(spark, root)


def archive_stream_ingest(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Load uploaded archives as a stream into bronze, each once; returns row counts."""
    configure(spark)
    root = new_run_folder(spark, "archive-stream")
    uploads = stream_archives.archive_upload_stream(spark, _feed_files(feeds_dir, "feed_archives"))
    stream_archives.start_archive_loading(uploads, root, f"{root}/_checkpoint").awaitTermination()
    return stream_archives.bronze_feed_counts(spark, root)


# ---------------------------------------------------------------- further reports

def duration_by_weekday_and_hour(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rides and mean ride minutes per weekday and start hour."""
    return reports.duration_by_weekday_and_hour(type_feeds(read_feeds(spark, feeds_dir)).trips)


def trip_feed_cleansing(spark: SparkSession, feeds_dir: str, warehouse: str | None = None) -> DataFrame:
    """One row per ride with all spellings unified; clean rides and those set aside are stored as two tables of a warehouse."""
    return cleansing.store_clean_trips(spark, read_feeds(spark, feeds_dir).trips, warehouse or _warehouse_root(spark))


def rider_accounts_per_person(spark: SparkSession, feeds_dir: str, warehouse: str | None = None) -> DataFrame:
    """The person behind each rider id of a warehouse; without one named, of the feed and all uploaded archives."""
    if warehouse:
        return people.rider_accounts_per_person(table_scan(configure(spark), warehouse, "silver", "riders"))
    uploaded = ingest.feed_records(ingest.stage_archive_records(_archives(spark, feeds_dir), _warehouse_root(spark)), "riders")
    return people.rider_accounts_per_person(conform.silver_riders(read_feeds(spark, feeds_dir).riders.unionByName(uploaded)))


def trip_membership_at_ride(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Whether each ride's rider was a member on that day."""
    silver = type_feeds(read_feeds(spark, feeds_dir))
    return membership.membership_at_ride(silver.trips, silver.riders)


def station_daily_rides(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rides started and ended per station id and calendar day."""
    return spending.station_daily_rides(type_feeds(read_feeds(spark, feeds_dir)).trips)


def member_retention_by_signup_year(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Members per account-start year whose account is still open in each later year."""
    return spending.member_retention_by_signup_year(type_feeds(read_feeds(spark, feeds_dir)).riders)


def fleet_peak_by_day(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Most bikes ridden at the same time per day, and when."""
    return operations.fleet_peak_by_day(type_feeds(read_feeds(spark, feeds_dir)).trips)


def station_bike_need(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Bikes and free docks each station needs at midnight, per day."""
    return operations.station_bike_need(type_feeds(read_feeds(spark, feeds_dir)).trips)


def station_route_times(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rides and median minutes of every route between stations."""
    return operations.station_route_times(type_feeds(read_feeds(spark, feeds_dir)).trips)


def station_demand_forecast(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Forecast of the rides starting at each station on each day of the coming month."""
    return operations.station_demand_forecast(type_feeds(read_feeds(spark, feeds_dir)).trips)


def station_rebalancing_plan(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Bikes to carry between stations each night over the shortest total distance."""
    silver = type_feeds(read_feeds(spark, feeds_dir))
    return rebalancing.station_rebalancing_plan(operations.station_bike_need(silver.trips), silver.stations)
