"""Column expressions and table operators on small hand-made rows, odd ones included."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from tablelearn.functions.hashing import unit_hash
from tablelearn.functions.predictions import stand_in_prediction
from tablelearn.functions.validation import image_verdict
from tablelearn.operators import points as pts
from tablelearn.operators.sampling import sample_by_key
from tablelearn.operators.versions import current_versions, version_report


def py_unit_hash(salt: str, key: int) -> float:
    return int(hashlib.md5(f"{salt}:{key}".encode()).hexdigest()[:8], 16) / 2**32


def test_unit_hash_matches_md5(spark):
    keys = [0, 1, 42, -7, 4611686018427390017, 9223372036854775807]
    df = spark.createDataFrame([(k,) for k in keys], "id bigint")
    got = {r.id: r.u for r in df.select("id", unit_hash("train", "id").alias("u")).collect()}
    for k in keys:
        assert abs(got[k] - py_unit_hash("train", k)) < 1e-15
        assert 0.0 <= got[k] < 1.0


def test_key_sample_survives_repartition_and_nests(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "image_id")
    a = {r.image_id for r in sample_by_key(df, 0.2, "s").collect()}
    b = {r.image_id for r in sample_by_key(df.repartition(7), 0.2, "s").collect()}
    bigger = {r.image_id for r in sample_by_key(df, 0.5, "s").collect()}
    assert a == b and a <= bigger
    assert sample_by_key(df, 0.0, "s").count() == 0
    assert sample_by_key(df, 1.0, "s").count() == 5000


def test_stand_in_prediction_is_wrong_only_below_threshold(spark):
    df = spark.range(0, 2000).select(F.col("id").alias("image_id"), (F.col("id") % 10).cast("int").alias("label"))
    rows = df.select("image_id", "label", stand_in_prediction(F.col("label"), F.col("image_id")).alias("p")).collect()
    for r in rows:
        v = py_unit_hash("pred", r.image_id)
        want = r.label if v >= 0.12 else (r.label + 1 + int(75 * v)) % 10
        assert r.p == want


def test_verdict_order(spark):
    ok = [1] * 4
    rows = [
        (None, [None] * 4, "label_missing"),
        (-1, [1, None, 1, 1], "label_unreadable"),
        (11, ok, "label_out_of_range"),
        (3, [1, None, 999, 1], "pixel_missing"),
        (3, [1, 256, 1, 1], "pixel_out_of_range"),
        (3, [0, 255, 1, 1], "valid"),
    ]
    df = spark.createDataFrame(rows, "label int, pixels array<int>, want string")
    got = df.select(image_verdict(F.col("label"), F.col("pixels")).alias("v"), "want").collect()
    assert all(r.v == r.want for r in got)


def test_current_versions_any_order_and_copies(spark):
    t = dt.datetime(2025, 1, 1)
    rows = [
        (1, t, 5), (1, t, 5), (1, t + dt.timedelta(days=3), 6), (1, t + dt.timedelta(days=3), 6),
        (2, t, None), (3, t + dt.timedelta(days=1), 7), (3, t, 8),
    ] + [(9, t, 1)] * 300  # one hot key holding most rows
    df = spark.createDataFrame(rows, "image_id bigint, ingested_at timestamp, label int")
    want = {(1, 6), (2, None), (3, 7), (9, 1)}
    for variant in (df, df.repartition(5), df.orderBy(F.rand(3))):
        got = {(r.image_id, r.label) for r in current_versions(variant).collect()}
        assert got == want


def test_version_report_null_safe_relabel(spark):
    t = dt.datetime(2025, 1, 1)
    later = t + dt.timedelta(days=2)
    rows = [
        (1, t, None), (1, later, None),  # two nulls: unchanged
        (2, t, None), (2, later, 4),  # null -> 4: changed
        (3, t, 4), (3, t, 4),  # exact copy only
        (4, t, 4),  # delivered once: absent
    ]
    df = spark.createDataFrame(rows, "image_id bigint, ingested_at timestamp, label int")
    got = {r.image_id: tuple(r)[1:] for r in version_report(df).collect()}
    assert got == {1: (2, 2, None, None, False), 2: (2, 2, None, 4, True), 3: (1, 2, 4, 4, False)}


def test_point_line_reasons(spark):
    lines = [
        (1, "12,31"), (2, " 12 , 31 "), (3, "12,31,"), (4, "12,31,,"), (5, ""), (6, "   "),
        (7, "12"), (8, "12,31,4"), (9, "12,,31"), (10, "12;31"), (11, "12,x31"),
        (12, "#comment, with comma"), (13, "-1.5,+2"), (14, ",5"), (15, "1.,2"), (16, "\t7,8\t"),
    ]
    df = spark.createDataFrame(lines, "line_id bigint, line string")
    tagged = {r.line_id: (r.reason, r.x, r.y) for r in pts.tag_lines(df).collect()}
    assert tagged[1] == (None, 12.0, 31.0)
    assert tagged[2] == (None, 12.0, 31.0)
    assert tagged[3] == (None, 12.0, 31.0)
    assert tagged[4] == (None, 12.0, 31.0)
    assert tagged[5][0] == "blank" and tagged[6][0] == "blank"
    for i in (7, 8, 9, 10):
        assert tagged[i][0] == "width", i
    for i in (11, 12, 14, 15):
        assert tagged[i][0] == "bad_token", i
    assert tagged[13] == (None, -1.5, 2.0)
    assert tagged[16] == (None, 7.0, 8.0)
    assert pts.parse_points(df).count() + pts.point_rejects(df).count() == len(lines)
