"""Inputs that are changed, retyped or oddly named are read right or refused."""

import pytest
from pyspark.sql import functions as F

from georisk.operators.movement import movement_filter
from georisk.plans.grid import risk_grid_build
from georisk.sources.tables import read_incidents
from georisk.streaming.commit_log import CommitLog


def test_attempt_ids_that_look_like_numbers(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    for batch, attempt in enumerate(["12345678e1234567", "0123456789012345"]):
        log.write(spark.range(5), "rows", batch, attempt)
        log.commit(batch, attempt)
    assert log.read("rows").count() == 10


def test_text_severity_and_missing_column(spark, odd, tmp_path):
    incidents = spark.read.parquet(f"{odd}/crime_records.parquet").limit(20)
    path = str(tmp_path / "text")
    incidents.withColumn("severity", F.lit("high")).write.parquet(path)
    assert read_incidents(spark, path).where("severity is null").count() == 20
    path = str(tmp_path / "renamed")
    incidents.withColumnRenamed("latitude", "lat").write.parquet(path)
    with pytest.raises(ValueError, match="latitude"):
        read_incidents(spark, path)


def test_grid_follows_its_input(spark, odd, tmp_path):
    incidents = spark.read.parquet(f"{odd}/crime_records.parquet").where("latitude between 21 and 22 and longitude between 79 and 80")
    path = str(tmp_path / "crime_records.parquet")
    incidents.limit(1).write.parquet(path)
    first = risk_grid_build(spark, str(tmp_path)).agg(F.sum("crime_count")).first()[0]
    incidents.limit(4).write.mode("append").parquet(path)
    assert (first, risk_grid_build(spark, str(tmp_path)).agg(F.sum("crime_count")).first()[0]) == (1, 5)


def test_long_walk_over_many_partitions(spark):
    # Steps of 4 m: every third ping is kept, whichever partition it is in.
    pings = spark.range(300).select(F.lit("u").alias("user_id"), F.col("id").alias("at"),
                                    (21 + F.col("id") * 4 / 111_000).alias("latitude"), F.lit(79.0).alias("longitude"))
    kept = [r["at"] for r in movement_filter(pings, ["at"], partitions=12).orderBy("at").collect()]
    assert kept == list(range(0, 300, 3))
