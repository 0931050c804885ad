"""Fixed schemas of the raw tables and readers that apply them.

Every read names its schema, so no job infers types from the data and a
renamed or retyped column fails at the scan instead of deep in a plan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INCIDENT_SCHEMA = T.StructType([
    T.StructField("crime_id", T.StringType()),
    T.StructField("crime_type", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("date_str", T.StringType()),
    T.StructField("time_str", T.StringType()),
    T.StructField("severity", T.IntegerType()),
    T.StructField("police_station", T.StringType()),
])

PING_SCHEMA = T.StructType([
    T.StructField("ping_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("time_str", T.StringType()),
    T.StructField("severity", T.IntegerType()),
    T.StructField("crime_type", T.StringType()),
])

JOURNEY_POINT = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("timestamp", T.StringType()),
])

JOURNEY_SCHEMA = T.StructType([
    T.StructField("journey_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("locations", T.ArrayType(JOURNEY_POINT)),
])

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("payload", T.StringType()),
])

FEEDBACK_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("feedback", T.StringType()),
    T.StructField("suggestion", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("time", T.StringType()),
    T.StructField("crime_type", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("processed", T.BooleanType()),
    T.StructField("processed_at", T.StringType()),
])

LOOKUP_SCHEMA = T.StructType([
    T.StructField("lookup_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("radius_km", T.DoubleType()),
])

SCHEMAS = {
    "crime_records": INCIDENT_SCHEMA,
    "location_pings": PING_SCHEMA,
    "journeys": JOURNEY_SCHEMA,
    "score_requests": REQUEST_SCHEMA,
    "safety_feedback": FEEDBACK_SCHEMA,
    "area_lookups": LOOKUP_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the service's Parquet tables with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """The same table as a file stream; new Parquet files arrive as micro-batches.

    A table stored as a folder of Parquet files is streamed as that folder; a
    table stored as one local file is streamed from its parent folder with a
    name filter.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(data_dir, name)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def stream_files(spark: SparkSession, path: str, name: str, fmt: str = "parquet",
                 max_files: int | None = None) -> DataFrame:
    """A folder of Parquet, JSON-lines or headered CSV files as a stream, with the table's fixed schema."""
    fmt = fmt.lower()
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").json(path)
    if fmt == "csv":
        return reader.option("header", True).option("mode", "PERMISSIVE").csv(path)
    raise ValueError(f"unsupported stream format: {fmt}")


def table_files(spark: SparkSession, data_dir: str, name: str) -> str:
    """A text that changes with the table's files: their paths, sizes and times of change. Reads the file list only."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(table_path(data_dir, name))
    row = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return f"{row[0]}:{row[1]}"


def read_incidents(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan an incident export (Parquet, headered CSV or JSON lines) with the incident schema.

    A field that cannot be read as its type becomes null instead of failing the
    job; a Parquet export without one of the columns is an error.
    """
    fmt = fmt.lower()
    reader = spark.read.schema(INCIDENT_SCHEMA)
    if fmt == "parquet":
        own = spark.read.parquet(path)
        if missing := [f.name for f in INCIDENT_SCHEMA if f.name not in own.columns]:
            raise ValueError(f"{path} has no column {', '.join(missing)}")
        return own.select(*[own[f.name] if own.schema[f.name].dataType == f.dataType
                            else own[f.name].try_cast(f.dataType).alias(f.name) for f in INCIDENT_SCHEMA])
    if fmt == "csv":
        return reader.option("header", True).option("mode", "PERMISSIVE").csv(path)
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").json(path)
    raise ValueError(f"unsupported incident format: {fmt}")


def read_feedback(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan exported feedback documents (Parquet or JSON lines) with the feedback schema."""
    fmt = fmt.lower()
    reader = spark.read.schema(FEEDBACK_SCHEMA)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").json(path)
    raise ValueError(f"unsupported feedback format: {fmt}")
