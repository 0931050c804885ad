"""State carried between batches: only a batch's users are read and written."""

import pytest

from georisk.streaming import user_state
from georisk.streaming.commit_log import CommitLog


@pytest.mark.parametrize("merge_after", [1, 2, 100])
def test_batches_touch_their_own_users(spark, tmp_path, monkeypatch, merge_after):
    monkeypatch.setattr(user_state, "MERGE_AFTER", merge_after)
    log = CommitLog(spark, str(tmp_path / "log"))
    known = {}
    for batch_id, users in enumerate([["a", "b", None, "c"], ["a"], [], [None, "d"], ["a", "b"]]):
        batch = spark.createDataFrame([(u, batch_id) for u in users], "user_id string, ping_id long")
        state = user_state.UserState(log, batch.schema)
        carried = state.of(batch)
        found = {} if carried is None else {r["user_id"]: r["ping_id"] for r in carried.collect()}
        assert found == {u: known[u] for u in users if u in known}
        # An attempt that fails before its commit changes nothing.
        state.carry(batch.selectExpr("user_id", "-1L as ping_id"), batch_id, "failed")
        log.commit(batch_id, "good", state.carry(batch, batch_id, "good"))
        written = log.folder("carried", batch_id, "good")
        assert {r["user_id"] for r in spark.read.schema(batch.schema).parquet(written).collect()} == set(users)
        known |= dict.fromkeys(users, batch_id)
