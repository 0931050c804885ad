"""Small Parquet tables written by tests, with the service's schemas."""

import os

from georisk.sources.tables import SCHEMAS


def write(spark, folder: str, name: str, rows: list) -> str:
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, f"{name}.parquet"))
    return folder


# Incident rows below are made up for the tests.
def incident(i, lat, lon, sev, ctype="Theft", date="2024-01-08", time="10:00", station="A PS"):
    return (f"I{i:04d}", ctype, "somewhere", lat, lon, date, time, sev, station)


SEVEN = [(10.9, 76.8, 1), (10.904, 76.804, 1), (10.908, 76.806, 3), (10.915, 76.815, 5),
         (10.916, 76.816, 5), (10.917, 76.817, 4), (10.925, 76.807, 1)]


def seven_incidents(spark, folder):
    return write(spark, folder, "crime_records", [incident(i, a, b, s) for i, (a, b, s) in enumerate(SEVEN)])
