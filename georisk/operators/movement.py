"""Movement filter: keep a user's first ping and each ping at least 10 m from the last kept one.

The rule is sequential (a ping is compared with the last *kept* ping, so a
plain ``lag`` is wrong), yet no task may hold all pings of one very active
device. The plan takes two passes, however many partitions a device spans:

1. Range-partition the pings by (user, order columns) and sort within
   partitions; a busy user spans several partitions. The result is
   checkpointed so both passes see the same partitions.
2. Each task streams its sorted partition in Arrow batches through the
   filter. It does not know yet which point was kept last before it, so it
   writes its rows as if there were none, and a short list that tells where
   it would end for any such point (see ``Continuations``).
3. Following these lists from partition to partition gives each one's true
   incoming point. Partitions that have one are filtered again with it; all
   other rows come from the first pass.
"""

from __future__ import annotations

import math
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from georisk.functions.geo import usable
from georisk.session import new_run_dir, ship_package, work_root

METERS_PER_DEGREE = 111_000.0
MIN_METERS = 10.0
# Degrees inside a hull that count as inside: far above rounding errors, far below a GPS fix's last digit.
MARGIN = 1e-12

SUMMARY_SCHEMA = "first_user string, last_user string, last_lat double, last_lon double, starts array<double>"
NOBODY = object()  # differs from every user, null included

Point = tuple[float, float]


def step_meters(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """Plain-degree distance in meters (no cosine correction)."""
    return math.sqrt((lat1 - lat2) ** 2 + (lon1 - lon2) ** 2) * METERS_PER_DEGREE


def _turn(a: Point, b: Point, p: Point) -> float:
    return (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])


def _hull(points: list[Point]) -> list[Point]:
    """Corners of the convex hull, counter-clockwise."""
    def half(ordered: list[Point]) -> list[Point]:
        out: list[Point] = []
        for p in ordered:
            while len(out) > 1 and _turn(out[-2], out[-1], p) <= 0:
                out.pop()
            out.append(p)
        return out[:-1]

    points = sorted(set(points))
    return points if len(points) < 3 else half(points) + half(points[::-1])


class Continuations:
    """Where a run of one user's pings ends, for any point kept before it.

    The first ping kept after a point is the first one outside a circle around
    it. A circle that holds some pings holds their convex hull, so only pings
    outside the hull of those before can be that ping, and none after two pings
    lie two radii apart. These few starts are each followed to the end.
    """

    def __init__(self, min_meters: float):
        self.min_meters, self.open = min_meters, True
        self.starts: dict[Point, None] = {}
        self.hull: list[Point] = []
        self.ends: dict[Point, list[Point]] = {}  # last kept ping -> starts that lead to it

    def add(self, p: Point) -> None:
        for end in [e for e in self.ends if step_meters(*p, *e) >= self.min_meters]:
            self.ends.setdefault(p, []).extend(self.ends.pop(end))
        if self.open and p not in self.starts and not self._inside(p):
            self.starts[p] = None
            self.ends.setdefault(p, []).append(p)
            self.open = all(step_meters(*p, *c) < 2.001 * self.min_meters for c in self.hull)
            self.hull = _hull([*self.hull, p])

    def _inside(self, p: Point) -> bool:
        return len(self.hull) > 2 and all(_turn(a, b, p) > MARGIN * math.dist(a, b)
                                          for a, b in zip(self.hull, self.hull[1:] + self.hull[:1]))

    def packed(self) -> list[float]:
        """Latitude and longitude of each start and of its end, in ping order."""
        end = {start: e for e, starts in self.ends.items() for start in starts}
        return [x for start in self.starts for x in (*start, *end[start])]


def incoming_points(summaries: list[dict], min_meters: float) -> dict[int, Point]:
    """Per partition whose first user goes on from the one before: the point kept last until then."""
    incoming, user, last = {}, NOBODY, None
    for s in sorted(summaries, key=lambda r: r["_pid"]):
        end = (s["last_lat"], s["last_lon"])
        if s["first_user"] == user:
            incoming[s["_pid"]] = last
            if s["starts"] is not None:
                at = iter(s["starts"])
                end = next(((c, d) for a, b, c, d in zip(at, at, at, at) if step_meters(a, b, *last) >= min_meters), last)
        user, last = s["last_user"], end
    return incoming


def _filled(frame: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    """All ``columns``, in order, with nulls for the ones a frame does not have."""
    for c in columns:
        if c not in frame.columns:
            frame[c] = None
    return frame[columns]


def _run(batches: Iterator[pd.DataFrame], incoming: dict[int, Point], min_meters: float,
         columns: list[str], summarize: bool) -> Iterator[pd.DataFrame]:
    """Stream sorted rows; yields kept rows and, if asked, one last row that sums the partition up.

    The partition index is read from the ``_pid`` column stamped before the
    checkpoint: a task's own index differs from it once the plan is composed
    with other inputs (a union renumbers partitions).
    """
    pid = None
    user = first_user = NOBODY
    last = None  # the user's last kept ping
    ahead = Continuations(min_meters) if summarize else None
    for pdf in batches:
        if pdf.empty:
            continue
        users = pdf["user_id"].to_numpy()
        lats = pdf["latitude"].to_numpy(dtype=float).tolist()
        lons = pdf["longitude"].to_numpy(dtype=float).tolist()
        if pid is None:
            pid, first_user = int(pdf["_pid"].iloc[0]), users[0]
        keep = np.zeros(len(pdf), dtype=bool)
        dist = np.full(len(pdf), np.nan)
        for i, p in enumerate(zip(lats, lons)):
            if users[i] != user:
                if user is NOBODY:
                    last = incoming.get(pid)
                else:
                    last = ahead = None
                user = users[i]
            if ahead:
                ahead.add(p)
            if last is None:
                keep[i], last = True, p
                continue
            d = step_meters(*p, *last)
            if d >= min_meters:
                keep[i], dist[i], last = True, d, p
        out = pdf[keep].copy()
        out["meters_from_last_kept"] = dist[keep]
        yield _filled(out, columns)
    if summarize and pid is not None:
        yield _filled(pd.DataFrame({
            "_pid": [pid], "_summary": [True], "first_user": [first_user], "last_user": [user],
            "last_lat": [last[0]], "last_lon": [last[1]], "starts": [ahead.packed() if ahead else None]}), columns)


def movement_filter(pings: DataFrame, order: list[str], min_meters: float = MIN_METERS,
                    partitions: int | None = None) -> DataFrame:
    """Kept pings with ``meters_from_last_kept`` (null for a user's first ping).

    ``pings`` must hold one row per ping with user_id, latitude, longitude and
    the ``order`` columns; rows with unusable coordinates are left out, and
    pings without a user count as one user's.
    """
    spark = pings.sparkSession
    work_root(spark)  # the checkpoint below needs the shared checkpoint folder
    ship_package(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pts = pings.where(usable("latitude") & usable("longitude"))
    ordered = (pts.repartitionByRange(n, "user_id", *order)
               .sortWithinPartitions("user_id", *order)
               .withColumn("_pid", F.spark_partition_id())
               .checkpoint(eager=True))
    # Summary rows leave the ping's columns null.
    own = [T.StructField(f.name, f.dataType) for f in ordered.schema.fields]
    kept_schema = T.StructType([*(f for f in own if f.name != "_pid"), T.StructField("meters_from_last_kept", T.DoubleType())])
    first_schema = T.StructType([*kept_schema.fields, T.StructField("_pid", T.IntegerType()),
                                 T.StructField("_summary", T.BooleanType()), *T._parse_datatype_string(SUMMARY_SCHEMA).fields])
    kept_names, first_names = kept_schema.names, first_schema.names

    first = new_run_dir(spark, "movement-first-pass")
    ordered.mapInPandas(lambda it: _run(it, {}, min_meters, first_names, True), first_schema).write.parquet(first)
    written = spark.read.parquet(first)
    summaries = written.where("_summary").select("_pid", *T._parse_datatype_string(SUMMARY_SCHEMA).names).collect()
    incoming = incoming_points([r.asDict() for r in summaries], min_meters)
    again = F.col("_pid").isin(list(incoming))
    kept = written.where(F.col("_summary").isNull() & ~again).select(*kept_names)
    if not incoming:
        return kept
    return kept.unionByName(ordered.where(again).mapInPandas(
        lambda it: _run(it, incoming, min_meters, kept_names, False), kept_schema))
