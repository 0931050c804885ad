"""Feedback loop: feedback table, processing ledger, pending documents and feedback incidents.

The ledger is an append-only Parquet table of (feedback_id, outcome,
processed_at, model_version). It is seeded from the documents' processed
flag, and every append anti-joins the ids already in it, so reruns add
nothing. Ledger rows are written only after the model that used them is
saved, so a failed retrain marks nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from georisk.functions.feedback import crime_type_hint, station_hint, time_period_hint
from georisk.sources.tables import FEEDBACK_SCHEMA
from georisk.sources.versioned import if_written, publish, read_current

LEDGER_SCHEMA = "feedback_id string, outcome string, processed_at string, model_version bigint"
FEEDBACK_SEVERITY = 4


def hints(feedback: DataFrame) -> DataFrame:
    return feedback.select("id", time_period_hint().alias("time_period"), station_hint().alias("police_station"),
                           crime_type_hint().alias("crime_type"))


def _blank(c: str):
    return F.col(c).isNull() | (F.col(c) == "")


def to_incidents(pending: DataFrame) -> DataFrame:
    """Pending documents with both coordinates as severity-4 incidents."""
    located = pending.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return located.select(
        F.concat(F.lit("feedback_"), F.col("id")).alias("crime_id"),
        F.when(~_blank("crime_type"), F.col("crime_type"))
         .otherwise(F.coalesce(crime_type_hint(), F.lit("Unknown"))).alias("crime_type"),
        F.lit("Feedback Location").alias("location"),
        F.col("lat").alias("latitude"), F.col("lon").alias("longitude"),
        F.substring("timestamp", 1, 10).alias("date_str"),
        F.when(~_blank("time"), F.col("time")).otherwise(F.lit("12:00")).alias("time_str"),
        F.lit(FEEDBACK_SEVERITY).cast("int").alias("severity"),
        F.coalesce(station_hint(), F.lit("Unknown PS")).alias("police_station"))


def augment(history: DataFrame, feedback_incidents: DataFrame) -> DataFrame:
    """History followed by feedback incidents, by column name, keeping every row."""
    return history.unionByName(feedback_incidents.select(*history.columns))


class FeedbackStore:
    """Feedback table and processing ledger under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.feedback_path = f"{self.root}/feedback"
        self.ledger_path = f"{self.root}/ledger"
        self.incidents_path = f"{self.root}/feedback_incidents"

    def ledger(self) -> DataFrame:
        found = if_written(lambda: self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path))
        return self.spark.createDataFrame([], LEDGER_SCHEMA) if found is None else found

    def feedback(self) -> DataFrame:
        return read_current(self.spark, self.feedback_path, FEEDBACK_SCHEMA)

    def _append_ledger(self, rows: DataFrame) -> DataFrame:
        """Append rows whose ids are not in the ledger yet; returns what was appended."""
        new = rows.select("feedback_id", "outcome", "processed_at", "model_version") \
            .join(self.ledger().select("feedback_id"), "feedback_id", "left_anti")
        staged = f"{self.root}/staged/{uuid.uuid4().hex}"
        new.write.parquet(staged)
        staged_rows = self.spark.read.parquet(staged)
        staged_rows.write.mode("append").parquet(self.ledger_path)
        return staged_rows

    def ingest(self, feedback: DataFrame) -> DataFrame:
        """Write the feedback table and seed the ledger from the processed flag (once)."""
        publish(feedback, self.feedback_path)
        seeded = self.feedback().where(F.coalesce(F.col("processed"), F.lit(False))).select(
            F.col("id").alias("feedback_id"), F.lit("seeded").alias("outcome"),
            F.col("processed_at"), F.lit(None).cast("long").alias("model_version"))
        return self._append_ledger(seeded)

    def pending(self, feedback: DataFrame | None = None) -> DataFrame:
        """Documents whose verdict is exactly 'Bad' and whose id is not in the ledger."""
        docs = feedback if feedback is not None else self.feedback()
        return (docs.where(F.col("feedback") == "Bad")
                .join(self.ledger().select(F.col("feedback_id").alias("id")), "id", "left_anti"))

    def add_incidents(self, incidents: DataFrame) -> None:
        """Append feedback incidents not accumulated yet (ids are unique per document)."""
        have = self.accumulated_incidents()
        if have is not None:
            incidents = incidents.join(have.select("crime_id"), "crime_id", "left_anti")
        staged = f"{self.root}/staged/{uuid.uuid4().hex}"
        incidents.write.parquet(staged)
        self.spark.read.parquet(staged).write.mode("append").parquet(self.incidents_path)

    def accumulated_incidents(self) -> DataFrame | None:
        return if_written(lambda: self.spark.read.parquet(self.incidents_path))

    def mark(self, pending: DataFrame, model_version: int | None) -> DataFrame:
        """Record handled documents: 'used' when located, 'rejected' when a coordinate is null."""
        used = F.col("lat").isNotNull() & F.col("lon").isNotNull()
        rows = pending.select(
            F.col("id").alias("feedback_id"), F.when(used, "used").otherwise("rejected").alias("outcome"),
            F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("processed_at"),
            F.lit(model_version).cast("long").alias("model_version"))
        return self._append_ledger(rows)
