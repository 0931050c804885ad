"""Saved grids and models are kept while the records stay the same, and loaded by other processes."""

import os
import subprocess
import sys

import pytest

from georisk.plans import common, feedback, model
from georisk.plans.service import refresh_risk_service
from georisk.sources.saved import fingerprint
from tests.tables import incident, write


def records(changed=None):
    rows = [incident(i, 10.9 + i % 7 / 100, 76.8 + i % 5 / 100, i % 5 + 1, ["Theft", "Murder"][i % 2], time=f"{i % 24}:00") for i in range(120)]
    return [*rows[:-1], changed or rows[-1]]


def answers(frame):
    return {r["artifact"]: (r["version"], r["source_rows"], r["reused"]) for r in frame.collect()}


def test_fingerprint_ignores_order_and_sees_nulls_and_repeats(spark):
    rows = [(1, None, "a"), (2, "a", None), (2, "a", None)]

    def of(rows, parts=1):
        return fingerprint(spark.createDataFrame(rows, "x int, y string, z string").repartition(parts))

    assert of(rows) == of(rows[::-1], 3)
    assert len({of(rows), of(rows[:2]), of([(1, "a", None), *rows[1:]]), of([(3, "a", None), *rows[:2]]), of([])}) == 5


def test_versions_rise_with_changes_only(spark, tmp_tables):
    write(spark, tmp_tables, "crime_records", records())
    assert answers(refresh_risk_service(spark, tmp_tables)) == {"grid": (1, 120, False), "model": (1, 120, False)}
    path = common.grid_for(spark, tmp_tables).path
    trained = model.train_for(spark, tmp_tables).model_path
    write(spark, tmp_tables, "crime_records", records()[::-1])
    assert answers(refresh_risk_service(spark, tmp_tables)) == {"grid": (1, 120, True), "model": (1, 120, True)}
    assert common.grid_for(spark, tmp_tables).path == path
    assert model.train_for(spark, tmp_tables).model_path == trained
    # A process of its own finds both versions through the shared folder alone.
    code = ("import sys; from georisk.session import build_session; from georisk.plans import model, common\n"
            "spark = build_session('local[2]', shuffle_partitions=2, extra={'spark.checkpoint.dir': sys.argv[2]})\n"
            "print(common.grid_for(spark, sys.argv[1]).path, model.train_for(spark, sys.argv[1]).model_path,"
            " model.predict_risk(spark, sys.argv[1]).count())")
    from georisk.session import work_root
    out = subprocess.run([sys.executable, "-c", code, tmp_tables, work_root(spark)], capture_output=True, text=True,
                         cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))), check=True)
    assert out.stdout.split() == [path, trained, "120"]
    write(spark, tmp_tables, "crime_records", records(incident(119, 10.9, 76.8, 2)))
    assert answers(refresh_risk_service(spark, tmp_tables)) == {"grid": (2, 120, False), "model": (2, 120, False)}
    assert common.grid_for(spark, tmp_tables).path != path


def test_a_failed_run_leaves_the_version_in_use(spark, tmp_tables, monkeypatch):
    from georisk.plans import service
    write(spark, tmp_tables, "crime_records", records())
    path = common.grid_for(spark, tmp_tables).path
    monkeypatch.setattr(common.RiskGrid, "build", classmethod(lambda *a, **k: 1 / 0))
    with pytest.raises(ZeroDivisionError):
        service.refresh_risk_service(spark, tmp_tables)
    assert common.grid_for(spark, tmp_tables).path == path


def test_one_ledger_for_all_runs(spark, tmp_tables, monkeypatch):
    write(spark, tmp_tables, "crime_records", records())
    # Made-up feedback.
    docs = [("a", "Bad", "", 10.9, 76.8, None, None, "2024-01-02T10:00:00", None, None), ("b", "Bad", "", None, 76.8, None, None, "2024-01-02", False, None),
            ("c", "Bad", "", 10.9, 76.8, None, None, "2024-01-02", True, "2024"), ("d", "Good", "", 10.9, 76.8, None, None, "2024-01-02", None, None)]
    write(spark, tmp_tables, "safety_feedback", docs)
    first = sorted(map(tuple, feedback.mark_processed(spark, tmp_tables).collect()))
    assert [r[:2] for r in first] == [("a", "used"), ("b", "rejected")]
    monkeypatch.setattr(feedback, "retrain", None)
    assert sorted(map(tuple, feedback.mark_processed(spark, tmp_tables).collect())) == first
