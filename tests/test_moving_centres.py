"""Centres that follow a stream, against a plain loop, with late and repeated deliveries and a stop."""

from __future__ import annotations

import pytest

from tablelearn.plans.points import point_parse
from tablelearn.streaming import moving_centres as mc


def plain(points: list[tuple[int, float, float]], lines: int) -> dict:
    centres, found = [(x, y, 0.0) for x, y in mc.STARTS], {}
    for batch in sorted({(i - 1) // lines for i, _, _ in points}):
        joined = [[], [], []]
        for i, x, y in sorted(points):
            if (i - 1) // lines == batch:
                far = [(x - cx) ** 2 + (y - cy) ** 2 for cx, cy, _ in centres]
                joined[far.index(min(far))].append((x, y))
        for c, own in enumerate(joined):
            x, y, w = centres[c]
            w, m = 0.8 * w, len(own)
            if m:
                x, y = ((w * old + sum(p[i] for p in own)) / (w + m) for i, old in enumerate((x, y)))
            centres[c] = (x, y, w + m)
            found[batch, c] = pytest.approx(centres[c], abs=1e-9)
    return found


def by_key(df) -> dict:
    rows = df.collect()
    found = {(r.batch, r.cluster_id): (r.x, r.y, r.weight) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("name", ["sf01", "odd"])
def test_whole_table(spark, request, name):
    folder = request.getfixturevalue(name)
    points = [tuple(r) for r in point_parse(spark, folder).collect()]
    assert by_key(mc.point_kmeans_stream(spark, folder)) == plain(points, 1000)


def test_deliveries_and_a_stop(spark, scratch, monkeypatch):
    # made-up lines: some are no points, and steps 3 and 4 have none
    lines = {i: f"{i * 7 % 50}, {i * 11 % 45},," if i % 9 else "no point" for i in range(1, 101) if not 31 <= i <= 50}
    deliveries = [range(1, 26), range(26, 64), range(1, 26), range(80, 101), range(64, 80), [9]]
    seen = set()
    for n, delivery in enumerate(deliveries):
        rows = [(i, lines[i]) for i in delivery if i in lines]
        spark.createDataFrame(rows, "line_id long, line string").coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        if n == 1:  # the centres cannot be written, as if the job had been stopped
            write = mc.write_batch

            def stopped(df, batch_id, path):
                if path.endswith("centres") and batch_id >= 0:
                    raise RuntimeError("stopped")
                write(df, batch_id, path)

            monkeypatch.setattr(mc, "write_batch", stopped)
            with pytest.raises(Exception, match="stopped"):
                mc.follow_points(spark, f"{scratch}/in", f"{scratch}/out", lines=10)
            monkeypatch.undo()
        got = by_key(mc.follow_points(spark, f"{scratch}/in", f"{scratch}/out", lines=10))
        seen |= {i for i, _ in rows}
        assert got == plain([(i, i * 7 % 50, i * 11 % 45) for i in seen if i % 9], 10)
    whole = by_key(mc.follow_points(spark, f"{scratch}/in", f"{scratch}/again", lines=10, max_files_per_trigger=2))
    assert whole == got
