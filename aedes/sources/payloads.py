"""Readers for payload files as they land from the feeds (JSON), with explicit schemas.

The tables the jobs read (``rain_polls``, ``forecast_polls``,
``cluster_features``) have one row per payload or feature.  These readers
produce the same rows from landed files: one JSON document per poll, or one
GeoJSON FeatureCollection per weekly cluster snapshot.  A multi-line document
is read by one task, so scale comes from many files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, MapType, StringType, StructField, StructType

from aedes.sources.schemas import FORECAST_DATA, GEOMETRY, RAIN_DATA

# Coordinates are kept as JSON text: their nesting depth differs between
# Polygon and MultiPolygon features.
FEATURE_COLLECTION = StructType(
    [
        StructField("type", StringType()),
        StructField("name", StringType()),
        StructField(
            "features",
            ArrayType(
                StructType(
                    [
                        StructField("type", StringType()),
                        StructField("geometry", GEOMETRY),
                        StructField("properties", MapType(StringType(), StringType())),
                    ]
                )
            ),
        ),
    ]
)
RAIN_PAYLOAD = StructType([StructField("code", IntegerType()), StructField("data", RAIN_DATA)])
FORECAST_PAYLOAD = StructType(
    [StructField("code", IntegerType()), StructField("errorMsg", StringType()), StructField("data", FORECAST_DATA)]
)


def read_geojson_features(spark: SparkSession, path: str) -> DataFrame:
    """One row per feature of every FeatureCollection file under ``path`` (cluster_features layout)."""
    docs = spark.read.schema(FEATURE_COLLECTION).option("multiLine", True).json(path)
    return docs.select(
        F.col("_metadata.file_name").alias("snapshot_file"), F.posexplode("features").alias("feature_pos", "f")
    ).select("snapshot_file", "feature_pos", F.col("f.type").alias("type"), F.col("f.geometry").alias("geometry"),
             F.col("f.properties").alias("properties"))


def _landed_at() -> Column:
    """When a file was written, as local wall-clock time like all times in the tables."""
    written = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    return F.convert_timezone(F.current_timezone(), F.lit("Asia/Singapore"), written)


def read_rainfall_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Rainfall poll documents as rain_polls rows; the file's modification time is the fetch time."""
    docs = spark.read.schema(RAIN_PAYLOAD).option("multiLine", True).json(path)
    return docs.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("poll_id"),
        _landed_at().alias("fetched_at"),
        "code",
        "data",
    )


def read_forecast_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Two-hour forecast documents as forecast_polls rows."""
    docs = spark.read.schema(FORECAST_PAYLOAD).option("multiLine", True).json(path)
    return docs.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("poll_id"),
        _landed_at().alias("fetched_at"),
        "code",
        F.col("errorMsg").alias("error_msg"),
        "data",
    )
