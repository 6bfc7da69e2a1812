"""Sessions over a stream of events against plain SQL, in disorder and with a stop in between."""

from __future__ import annotations

import datetime as dt
import os
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from tablelearn.streaming import sessions

SESSIONS_SQL = """
WITH seen AS (SELECT DISTINCT event_id, user_id, ts FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
apart AS (SELECT *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE AS apart FROM seen),
numbered AS (SELECT *, count(*) FILTER (WHERE apart) OVER (PARTITION BY user_id ORDER BY ts) AS number FROM apart)
SELECT user_id, min(ts), max(ts), count(*) FROM numbered GROUP BY user_id, number"""


def plain(files: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute(f"CREATE VIEW events AS SELECT * FROM read_parquet('{files}')")
    return sorted(con.execute(SESSIONS_SQL).fetchall())


@pytest.mark.parametrize("name", ["sf01", "odd"])
def test_whole_table(spark, request, name):
    folder = request.getfixturevalue(name)
    got = sessions.user_session_stream(spark, folder).collect()
    assert sorted(map(tuple, got)) == plain(os.path.join(folder, "events.parquet"))


def test_disorder_repeats_and_a_stop(spark, scratch, monkeypatch):
    rnd = random.Random(1)
    start = dt.datetime(2025, 5, 1, 22)
    # made-up events: one user has half of all, and many sessions run over midnight
    rows = [(i, start + dt.timedelta(minutes=rnd.choice([1, 4, 30]) * rnd.randint(0, 130)), rnd.choice([7, 7, 7, 1, 2, None])) for i in range(600)]
    rows += rows[:50] + [(9, start, 1), (9, start, 2), (10_000, None, 1)]
    rnd.shuffle(rows)
    for i in range(4):
        some = spark.createDataFrame(rows[i::4], "event_id long, ts timestamp_ntz, user_id long")
        some.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        if i == 2:  # the first write of the pieces fails, as if the job had been stopped
            write = sessions.write_batch

            def stopped(df, batch_id, path, by=None):
                if path.endswith("pieces"):
                    raise RuntimeError("stopped")
                write(df, batch_id, path, by)

            monkeypatch.setattr(sessions, "write_batch", stopped)
            with pytest.raises(Exception, match="stopped"):
                sessions.user_sessions(spark, f"{scratch}/in", f"{scratch}/out", max_files_per_trigger=1)
            monkeypatch.undo()
        got = sessions.user_sessions(spark, f"{scratch}/in", f"{scratch}/out", max_files_per_trigger=1)
        assert sorted(map(tuple, got.collect())) == plain(f"{scratch}/in/*.parquet")
    assert got.agg(F.sum("events")).first()[0] == len({r for r in rows if r[1] and r[2] is not None})
