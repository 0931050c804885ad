"""Shared inputs of the jobs: the incident table and the built grids.

The three-tier grid is a saved version that every process loads while the
incident records stay the same. Its variants are derived once per session.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from georisk.operators.grid import THREE_TIER, RiskGrid
from georisk.session import new_run_dir
from georisk.sources.saved import SavedVersions
from georisk.sources.tables import read_table, table_files

_LOCK = threading.RLock()
_GRIDS: dict[tuple, RiskGrid] = {}


def incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crime_records")


def save_grid(spark: SparkSession, data_dir: str, state: dict) -> tuple[RiskGrid, int]:
    """Build the three-tier grid and put it into use as a new version."""
    grid = RiskGrid.build(spark, incidents(spark, data_dir), new_run_dir(spark, "grid"))
    rows = grid.cells().agg(F.sum("crime_count")).first()[0] or 0
    return grid, SavedVersions(spark, data_dir).add("grid", grid.path, state, rows)


def grid_for(spark: SparkSession, data_dir: str, tiers: str = THREE_TIER, compat: bool = False) -> RiskGrid:
    """The grid over ``data_dir``'s incident records: the saved version if it is current, else a new one."""
    files = table_files(spark, data_dir, "crime_records")
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), files, tiers, compat)
    with _LOCK:
        if key not in _GRIDS:
            if compat:
                _GRIDS[key] = RiskGrid.build(spark, incidents(spark, data_dir), new_run_dir(spark, "grid-compat"), tiers, compat)
            elif tiers != THREE_TIER:
                _GRIDS[key] = RiskGrid.rezoned(grid_for(spark, data_dir), new_run_dir(spark, f"grid-{tiers}"), tiers)
            else:
                versions = SavedVersions(spark, data_dir)
                found = versions.current("grid", files)
                _GRIDS[key] = RiskGrid.load(spark, found["path"]) if found else save_grid(spark, data_dir, versions.state())[0]
        return _GRIDS[key]
