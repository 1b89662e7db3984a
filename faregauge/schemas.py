"""Fixed schemas and column lists shared by batch and stream code."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw trip exports, in file order.  Money columns arrive as numbers in the
# columnar exports and as text in CSV; both are typed by the ingest step.
RIDESHARE_COLUMNS = [
    "trip_id", "start_time", "end_time", "duration_seconds", "distance_miles",
    "pickup_census_tract", "dropoff_census_tract",
    "pickup_community_area", "dropoff_community_area",
    "fare", "tip", "additional_charges", "trip_total",
    "shared_trip_authorized", "number_pools",
    "pickup_centroid_latitude", "pickup_centroid_longitude", "pickup_centroid_location",
    "dropoff_centroid_latitude", "dropoff_centroid_longitude", "dropoff_centroid_location",
]

TAXI_COLUMNS = [
    "trip_id", "taxi_id", "start_time", "end_time",
    "duration_seconds", "distance_miles",
    "pickup_census_tract", "dropoff_census_tract",
    "pickup_community_area", "dropoff_community_area",
    "fare", "tip", "tolls", "additional_charges", "trip_total",
    "payment_type", "company",
    "pickup_centroid_latitude", "pickup_centroid_longitude", "pickup_centroid_location",
    "dropoff_centroid_latitude", "dropoff_centroid_longitude", "dropoff_centroid_location",
]

RIDESHARE_MONEY = ["fare", "tip", "additional_charges", "trip_total"]
TAXI_MONEY = ["fare", "tip", "tolls", "additional_charges", "trip_total"]

MONEY_TYPE = T.DecimalType(12, 2)
DISTANCE_TYPE = T.DecimalType(18, 6)


def _fields(columns, overrides):
    return T.StructType([T.StructField(c, overrides.get(c, T.StringType()), True) for c in columns])


def raw_text_schema(columns):
    """Every column as text: how CSV exports are bound, by position."""
    return _fields(columns, {})


def raw_columnar_schema(columns, money):
    """Columnar exports: money as double, pool count as long, the rest text."""
    overrides = {c: T.DoubleType() for c in money}
    if "number_pools" in columns:
        overrides["number_pools"] = T.LongType()
    return _fields(columns, overrides)


RIDESHARE_RAW = raw_columnar_schema(RIDESHARE_COLUMNS, RIDESHARE_MONEY)
TAXI_RAW = raw_columnar_schema(TAXI_COLUMNS, TAXI_MONEY)

TRANSIT_COLUMNS = ["service_date", "day_type", "bus_count", "rail_count", "total_count"]
TRANSIT_SCHEMA = T.StructType([
    T.StructField("service_date", T.StringType()),
    T.StructField("day_type", T.StringType()),
    T.StructField("bus_count", T.LongType()),
    T.StructField("rail_count", T.LongType()),
    T.StructField("total_count", T.LongType()),
])

# Breakdown suffixes of the daily case, death and hospitalization counts,
# in file order.
COVID_BREAKDOWNS = [
    "0_17", "18_29", "30_39", "40_49", "50_59", "60_69", "70_79", "80plus", "_age_unknown",
    "_female", "_male", "_gender_unknown",
    "_latin", "_asian_nonlatin", "_black_nonlatin", "_white_nonlatin", "_otherrace_nonlatin",
    "_unknown_race",
]
COVID_COLUMNS = (
    ["service_date", "cases_total", "death_total", "hosp_total"]
    + [f"{prefix}{suffix}" for prefix in ("cases", "death", "hosp") for suffix in COVID_BREAKDOWNS]
)
COVID_SCHEMA = T.StructType(
    [T.StructField("service_date", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in COVID_COLUMNS[1:]]
)

AREA_SCHEMA = T.StructType([
    T.StructField("area_name", T.StringType()),
    T.StructField("area_num", T.StringType()),
])

SUBMISSION_SCHEMA = T.StructType([
    T.StructField("submission_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
    T.StructField("ridetype", T.StringType()),
    T.StructField("daytype", T.StringType()),
    T.StructField("pickup_community_area", T.StringType()),
    T.StructField("dropoff_community_area", T.StringType()),
    T.StructField("duration", T.StringType()),
    T.StructField("distance", T.StringType()),
    T.StructField("total", T.StringType()),
    T.StructField("tip", T.StringType()),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("arrival_ts", T.TimestampNTZType()),
    T.StructField("value", T.StringType()),
])

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("year", T.StringType()),
    T.StructField("month", T.StringType()),
    T.StructField("daytype", T.StringType()),
    T.StructField("pickup_area", T.StringType()),
    T.StructField("dropoff_area", T.StringType()),
])

# Hourly totals: one row per date, start hour and area-number route.
HOURLY_KEYS = [
    "year", "month_num", "service_date", "day_of_week", "hour",
    "pickup_community_area", "dropoff_community_area",
]
HOURLY_MEASURES = [
    "duration_seconds", "miles_tenths", "fare_cents", "tip_cents",
    "additional_charges_cents", "trip_total_cents",
]

# Serving counters: one row per period, day type, named route, hour, ride type.
PERIOD_ROUTE = ["year", "month", "daytype", "pickup_area", "dropoff_area"]
SERVING_PARTS = PERIOD_ROUTE + ["hour", "ridetype"]
SERVING_COUNTERS = [
    "duration_seconds", "miles_tenths", "tip_cents",
    "additional_charges_cents", "trip_total_cents", "num_rides",
]
STREAM_COUNTERS = ["duration_seconds", "miles_tenths", "tip_cents", "trip_total_cents", "num_rides"]

SERVING_SCHEMA = T.StructType(
    [T.StructField("key", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in SERVING_PARTS]
    + [T.StructField(c, T.LongType()) for c in SERVING_COUNTERS]
)
SPEED_SCHEMA = T.StructType(
    [T.StructField("key", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in SERVING_PARTS]
    + [T.StructField(c, T.LongType()) for c in STREAM_COUNTERS]
)

# Wide comparison measures, each suffixed _rs and _taxi.
WIDE_MEASURES = ["duration_seconds", "miles_tenths", "trip_total_cents", "tip_cents", "num_rides"]
RIDE_TYPES = {"rideshare": "rs", "taxi": "taxi"}

# Ride-report message fields: seven texts, then four integers.
REPORT_TEXT_FIELDS = [
    "ridetype", "pickup_community_area", "dropoff_community_area",
    "year", "month", "hour", "daytype",
]
REPORT_NUMBER_FIELDS = ["duration_seconds", "miles_tenths", "tip_cents", "trip_total_cents"]
REPORT_FIELDS = REPORT_TEXT_FIELDS + REPORT_NUMBER_FIELDS
