"""Movement filter, feedback ledger and retraining laws."""

import datetime
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from georisk.operators.movement import (METERS_PER_DEGREE, MIN_METERS, Continuations, incoming_points, movement_filter,
                                        step_meters)
from georisk.plans import feedback
from tests.tables import write

UTC = datetime.timezone.utc


def test_walk_in_four_meter_steps(spark):
    base = datetime.datetime(2024, 1, 1, tzinfo=UTC)
    meters = [0, 4, 8, 12, 16, 24]
    rows = [(i, "u1", base + datetime.timedelta(seconds=i), 10.0 + m / 111000.0, 76.0) for i, m in enumerate(meters)]
    df = spark.createDataFrame(rows, "ping_id long, user_id string, ts timestamp, latitude double, longitude double")
    kept = movement_filter(df, ["ts", "ping_id"]).orderBy("ping_id").collect()
    assert [r["ping_id"] for r in kept] == [0, 3, 5]
    assert kept[0]["meters_from_last_kept"] is None
    assert kept[1]["meters_from_last_kept"] == pytest.approx(12.0)


def _brute(pdf: pd.DataFrame):
    pdf = pdf.sort_values(["user_id", "ts", "ping_id"])
    kept = set()
    for _, g in pdf.groupby("user_id", sort=False):
        last = None
        for r in g.itertuples():
            if last is None or math.sqrt((r.latitude - last[0]) ** 2 + (r.longitude - last[1]) ** 2) * 111000 >= 10:
                kept.add(r.ping_id)
                last = (r.latitude, r.longitude)
    return kept


@pytest.mark.parametrize("partitions", [1, 8, 64])
def test_movement_filter_matches_one_pass_per_user(spark, sf001, partitions):
    pings = spark.read.parquet(os.path.join(sf001, "location_pings.parquet")).dropDuplicates(["ping_id"]) \
        .where(~F.isnan("latitude") & ~F.isnan("longitude") & F.col("latitude").isNotNull()
               & F.col("longitude").isNotNull()).select("ping_id", "user_id", "ts", "latitude",
                                                                    "longitude")
    got = {r["ping_id"] for r in movement_filter(pings, ["ts", "ping_id"], partitions=partitions)
           .select("ping_id").collect()}
    assert got == _brute(pings.toPandas())


def test_steady_walk_over_two_hundred_partitions(spark):
    # A made-up walk in 4 m steps, and pings without a user that stay within a few meters.
    start = datetime.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [(i, "u1" if i < 1800 else None, start + datetime.timedelta(seconds=i),
             21.0 + 4 * i / 111000 if i < 1800 else 21.0 + i % 7 / 111000, 79.0) for i in range(2000)]
    df = spark.createDataFrame(rows, "ping_id long, user_id string, ts timestamp, latitude double, longitude double")
    kept = {r["ping_id"] for r in movement_filter(df, ["ts", "ping_id"], partitions=200).select("ping_id").collect()}
    assert kept == _brute(df.toPandas().fillna({"user_id": ""}))


@pytest.mark.parametrize("meters", [0.5, 3, 6, 15])
def test_partition_ends_follow_from_any_incoming_point(meters):
    # Made-up tracks: one stays around a place, the other drifts away from it.
    rng = np.random.default_rng(int(meters * 2))
    for drift in (False, True):
        steps = rng.normal(0, meters, (600, 2)) / METERS_PER_DEGREE
        track = [tuple(p) for p in (np.round([21, 79] + (steps.cumsum(axis=0) if drift else steps), 7)).tolist()]
        want, last, summaries = {}, None, []
        for pid in range(20):
            ahead, alone = Continuations(MIN_METERS), None
            if pid:
                want[pid] = last
            for p in track[pid * 30:pid * 30 + 30]:
                ahead.add(p)
                if last is None or step_meters(*p, *last) >= MIN_METERS:
                    last = p
                if alone is None or step_meters(*p, *alone) >= MIN_METERS:
                    alone = p
            summaries.append({"_pid": pid, "first_user": "u", "last_user": "u", "last_lat": alone[0], "last_lon": alone[1],
                              "starts": ahead.packed()})
        assert incoming_points(summaries, MIN_METERS) == want


def _feedback_rows():
    # made-up feedback documents for the test
    return [
        ("f1", "Bad", "unsafe at night near Old Bazaar PS, robbery", 21.2, 79.1, "22:10", "", "2024-01-02T10:00:00",
         False, None),
        ("f2", "bad", "lowercase verdict", 21.2, 79.1, "10:00", "Theft", "2024-01-02T10:00:00", False, None),
        ("f3", "Good", "fine", 21.2, 79.1, "10:00", "Theft", "2024-01-02T10:00:00", False, None),
        ("f4", "Bad", "already used", 21.2, 79.1, "10:00", "Theft", "2024-01-01T10:00:00", True,
         "2024-01-03T00:00:00"),
        ("f5", "Bad", "no position", None, 79.1, "", None, "2024-01-04T10:00:00", None, None),
        ("f6", "Bad", "at zero", 0.0, 0.0, None, "Assault", "2024-01-05T10:00:00", False, None),
    ]


def test_pending_and_feedback_incidents(spark, tmp_tables):
    write(spark, tmp_tables, "safety_feedback", _feedback_rows())
    pending = sorted(r["id"] for r in feedback.pending_feedback(spark, tmp_tables).collect())
    assert pending == ["f1", "f5", "f6"]
    inc = {r["crime_id"]: r for r in feedback.feedback_to_incidents(spark, tmp_tables).collect()}
    assert set(inc) == {"feedback_f1", "feedback_f6"}
    f1 = inc["feedback_f1"]
    assert (f1["crime_type"], f1["police_station"], f1["time_str"], f1["severity"], f1["date_str"]) == (
        "robbery", "Bazaar", "22:10", 4, "2024-01-02")
    assert inc["feedback_f6"]["time_str"] == "12:00" and inc["feedback_f6"]["latitude"] == 0.0


def test_ledger_laws(spark, tmp_tables):
    from georisk.operators.feedback import FeedbackStore
    from georisk.plans.common import incidents
    from tests.tables import seven_incidents
    seven_incidents(spark, tmp_tables)
    write(spark, tmp_tables, "safety_feedback", _feedback_rows())
    store = FeedbackStore(spark, os.path.join(tmp_tables, "store"))
    docs = spark.read.parquet(os.path.join(tmp_tables, "safety_feedback.parquet"))
    seeded = store.ingest(docs)
    assert [r["feedback_id"] for r in seeded.collect()] == ["f4"]
    assert store.ingest(docs).count() == 0
    snap = os.path.join(tmp_tables, "pending")
    store.pending().write.parquet(snap)
    version, marked = feedback.retrain(spark, store, incidents(spark, tmp_tables), spark.read.parquet(snap),
                                       os.path.join(tmp_tables, "models"))
    got = {r["feedback_id"]: r["outcome"] for r in marked.collect()}
    assert got == {"f1": "used", "f5": "rejected", "f6": "used"} and version == 1
    assert store.pending().count() == 0
    assert store.mark(spark.read.parquet(snap), 2).count() == 0
    assert store.ledger().count() == 4


def test_augment_keeps_every_row(spark, tmp_tables):
    from tests.tables import seven_incidents
    seven_incidents(spark, tmp_tables)
    write(spark, tmp_tables, "safety_feedback", _feedback_rows())
    assert feedback.augment_incidents(spark, tmp_tables).count() == 7 + 2
