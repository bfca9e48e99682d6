"""Explicit schemas of the raw input tables and of the five stored tables.

Every reader in the package applies one of these, so a scan never infers types
and the nested payload columns are pruned down to the fields a job touches.
"""

from __future__ import annotations

from pyspark.sql import Column as Expression
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in fields])


STATION = StructType(
    [
        StructField("id", StringType()),
        StructField("device_id", StringType()),
        StructField("name", StringType()),
        StructField("area", StringType()),
    ]
)
POINT = StructType([StructField("stationId", StringType()), StructField("value", DoubleType())])
READING = StructType([StructField("timestamp", StringType()), StructField("data", ArrayType(POINT))])
RAIN_DATA = StructType(
    [StructField("stations", ArrayType(STATION)), StructField("readings", ArrayType(READING))]
)
FORECAST_ITEM = StructType(
    [
        StructField("update_timestamp", StringType()),
        StructField(
            "forecasts",
            ArrayType(StructType([StructField("area", StringType()), StructField("forecast", StringType())])),
        ),
    ]
)
FORECAST_DATA = StructType([StructField("items", ArrayType(FORECAST_ITEM))])
GEOMETRY = StructType([StructField("type", StringType()), StructField("coordinates", StringType())])

INPUT_SCHEMAS: dict[str, StructType] = {
    "requests": _s(
        ("request_id", LongType()),
        ("postal_code", StringType()),
        ("request_ts", TimestampNTZType()),
        ("received_at", TimestampNTZType()),
        ("channel", StringType()),
    ),
    "wait_arrivals": _s(
        ("ingest_seq", LongType()),
        ("arrived_at", TimestampNTZType()),
    ),
    "wait_feed": _s(
        ("ingest_seq", LongType()),
        ("source", StringType()),
        ("hospital_name", StringType()),
        ("patients_waiting", StringType()),
        ("doctor_wait_time", StringType()),
        ("updated_at", TimestampNTZType()),
    ),
    "wait_pages": _s(
        ("page_id", LongType()),
        ("layout", StringType()),
        ("hospital_name", StringType()),
        ("html", StringType()),
        ("fetched_at", TimestampNTZType()),
    ),
    "rain_polls": _s(
        ("poll_id", LongType()),
        ("fetched_at", TimestampNTZType()),
        ("code", IntegerType()),
        ("data", RAIN_DATA),
    ),
    "rain_days": _s(
        ("payload_id", LongType()),
        ("requested_date", DateType()),
        ("page", IntegerType()),
        ("fetched_at", TimestampNTZType()),
        ("code", IntegerType()),
        ("data", RAIN_DATA),
    ),
    "forecast_polls": _s(
        ("poll_id", LongType()),
        ("fetched_at", TimestampNTZType()),
        ("code", IntegerType()),
        ("error_msg", StringType()),
        ("data", FORECAST_DATA),
    ),
    "cluster_features": _s(
        ("snapshot_file", StringType()),
        ("feature_pos", IntegerType()),
        ("type", StringType()),
        ("geometry", GEOMETRY),
        ("properties", MapType(StringType(), StringType())),
    ),
    "gazetteer": _s(
        ("address_id", LongType()),
        ("postal", StringType()),
        ("address", StringType()),
        ("blk_no", StringType()),
        ("road_name", StringType()),
        ("building", StringType()),
        ("latitude", DoubleType()),
        ("longitude", DoubleType()),
    ),
    "hospitals": _s(
        ("hospital_name", StringType()),
        ("short_name", StringType()),
        ("base_travel_minutes", DoubleType()),
    ),
    "lookup_rules": _s(
        ("rule_set", StringType()),
        ("priority", IntegerType()),
        ("pattern", StringType()),
        ("value", StringType()),
    ),
}


class Column:
    """A stored-table column: type, nullability and declared maximum length."""

    def __init__(self, name: str, dtype, nullable: bool = True, max_length: int | None = None):
        self.name = name
        self.dtype = dtype
        self.nullable = nullable
        self.max_length = max_length


# The five stored tables with their declared column types, NOT NULL flags and
# VARCHAR lengths.
STORED_TABLES: dict[str, list[Column]] = {
    "hospital_wait_times": [
        Column("hospital_name", StringType(), False, 100),
        Column("patients_waiting_count", IntegerType()),
        Column("doctor_wait_minutes", IntegerType()),
        Column("wait_time_hrs", DecimalType(4, 2), False),
        Column("updated_at", TimestampNTZType()),
    ],
    "weather_realtime": [
        Column("area_name", StringType(), False, 100),
        Column("postal_prefix", StringType(), True, 10),
        Column("reading_value", DecimalType(5, 2), False),
        Column("is_heavy_rain", BooleanType()),
        Column("recorded_at", TimestampNTZType()),
    ],
    "weather_forecast": [
        Column("area_name", StringType(), False, 100),
        Column("postal_prefix", StringType(), True, 10),
        Column("forecast_text", StringType(), False, 100),
        Column("will_rain", BooleanType(), False),
        Column("updated_at", TimestampNTZType()),
    ],
    "weather_history": [
        Column("area_name", StringType(), False, 100),
        Column("postal_prefix", StringType(), True, 10),
        Column("record_date", DateType(), False),
        Column("total_rainfall_mm", DecimalType(5, 2), False),
        Column("is_catalyst_day", BooleanType()),
    ],
    "dengue_clusters": [
        Column("postal_district", StringType(), True, 20),
        Column("location_name", StringType(), True, 150),
        Column("case_count", IntegerType()),
        Column("cluster_severity", StringType(), True, 50),
        Column("report_month", StringType(), True, 20),
    ],
}

# Keys used when a stored table is upserted.
STORED_KEYS: dict[str, list[str]] = {
    "weather_realtime": ["area_name", "recorded_at"],
    "weather_forecast": ["area_name"],
    "weather_history": ["area_name", "record_date"],
}


def stored_schema(table: str) -> StructType:
    """Spark schema of a stored table (nullability kept as declared)."""
    return StructType([StructField(c.name, c.dtype, c.nullable) for c in STORED_TABLES[table]])


def stored_defaults(table: str, load_time: str) -> dict[str, Expression]:
    """What missing values of a stored table become when it is loaded from files."""
    declared = {
        "reading_value": F.lit(0).cast("decimal(5,2)"), "case_count": F.lit(0), "is_heavy_rain": F.lit(False), "is_catalyst_day": F.lit(False),
        "updated_at": F.lit(load_time).cast("timestamp_ntz"), "recorded_at": F.lit(load_time).cast("timestamp_ntz"),
    }
    return {c.name: declared[c.name] for c in STORED_TABLES[table] if c.name in declared}


# Column layout of the simple geocoder's output file: thirteen text columns.
SIMPLE_GEOCODER_COLUMNS = [
    "LOCALITY",
    "CASE_SIZE",
    "FMEL_UPD_D",
    "POSTAL",
    "POSTAL_PREFIX",
    "VERIFIED",
    "ADDRESS",
    "BLK_NO",
    "ROAD_NAME",
    "BUILDING",
    "LATITUDE",
    "LONGITUDE",
    "MATCH_COUNT",
]

# Column layout of the two-pass geocoder's output file: sixteen text columns.
TWO_PASS_GEOCODER_COLUMNS = [
    "OBJECTID",
    "LOCALITY",
    "CASE_SIZE",
    "SOURCE",
    "QUERY",
    "QUERY_TYPE",
    "POSTAL",
    "POSTAL_PREFIX",
    "VERIFIED",
    "ADDRESS",
    "BLK_NO",
    "ROAD_NAME",
    "BUILDING",
    "LATITUDE",
    "LONGITUDE",
    "MATCH_COUNT",
]
