"""Language identification, text quality and URL verdicts."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelearn.llm import language, quality, urls

DOCS = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


def test_languages_of_unseen_documents(documents):
    docs, _ = documents
    model = language.learn_languages(docs.where("doc_id % 3 <> 1"), per_language=100)
    assert len(model.languages) > len(set(model.languages))  # several centroids each
    found = language.identify_languages(docs.where("doc_id % 3 = 1"), model).collect()
    right = [r["lang"] == r["lang_pred"] for r in found]
    assert np.mean(right) > 0.97
    assert np.mean([r["rejected"] for r in found]) < 0.01
    assert all(0 <= r["score"] <= 1 for r in found)


def test_language_of_odd_texts(spark):
    # made-up texts of two made-up languages
    rows = [(i, f"bara {'dudo ' * (i % 3 + 1)}fari", "aa") for i in range(20)]
    rows += [(100 + i, f"xyx {'zyzz ' * (i % 3 + 1)}wyx", "bb") for i in range(20)]
    docs = spark.createDataFrame(rows, DOCS)
    model = language.learn_languages(docs)
    odd = [(1, None), (2, ""), (3, "12 + 7 !!"), (4, "Bara dudo"), (5, "zyzz " * 50_000), (6, "ψωμί και νερό")]
    frame = spark.createDataFrame(odd, "doc_id long, text string").withColumn("LANG_PRED", F.lit("clash"))
    got = {r["doc_id"]: r for r in language.identify_languages(frame, model).collect()}
    assert [got[i]["lang_pred"] for i in (1, 2, 3, 4, 5)] == ["und", "und", "und", "aa", "bb"]
    assert [got[i]["rejected"] for i in range(1, 7)] == [True, True, True, False, False, True]
    nothing = language.learn_languages(docs.where("false"))
    assert {r["lang_pred"] for r in language.identify_languages(docs, nothing).collect()} == {"und"}
    assert language.identify_languages(docs.where("false"), model).count() == 0


def test_quality_of_unseen_documents(documents):
    docs, labels = documents
    known = docs.join(labels, "doc_id")
    model = quality.learn_quality(known.where("doc_id % 5 <> 0"), per_label=500)
    found = quality.score_quality(known.where("doc_id % 5 = 0"), model).collect()
    good = np.array([r["score"] for r in found if r["quality"] == 1])
    bad = np.array([r["score"] for r in found if r["quality"] == 0])
    assert (good[:, None] > bad[None, :]).mean() > 0.95
    assert np.mean([r["predicted"] == r["quality"] for r in found]) > 0.9


def test_quality_of_odd_texts(spark):
    rows = [("fine words here " * (i + 1), 1) for i in range(30)] + [("@@ ## !! " * (i + 1), 0) for i in range(30)]
    labelled = spark.createDataFrame(rows + [(None, 1), ("other", None)], "text string, quality int")
    model = quality.learn_quality(labelled)
    odd = spark.createDataFrame([(None,), ("",), ("fine words",), ("## !!",)], "text string")
    got = [r["score"] for r in quality.score_quality(odd, model).collect()]
    assert got[0] == got[1] and got[2] > 0.5 > got[3]


@pytest.mark.parametrize("label, least, most", [(1, 0.9, 1), (0, 0, 0.1), (2, 0.5, 0.5)])
def test_quality_without_both_labels(spark, label, least, most):
    labelled = spark.createDataFrame([(f"words {i}", i % 2) for i in range(40)], "text string, quality int")
    model = quality.learn_quality(labelled.where(F.col("quality") == label))
    got = {r["score"] for r in quality.score_quality(labelled, model).collect()}
    assert len(got) == 1 and least <= got.pop() <= most
    assert quality.score_quality(labelled.where("false"), model).collect() == []


def test_dual_descent_finds_the_smallest_loss():
    draw = np.random.default_rng(3)
    rows = [np.sort(draw.choice(40, 8, replace=False)) for _ in range(60)]
    good = np.array([(row < 20).sum() + draw.normal() > 4 for row in rows])
    ratios = quality.log_count_ratios(rows, good)
    weights = quality.fit_hinge(rows, good, ratios, epochs=500)

    def loss(w):
        margins = np.array([w[row] @ quality._scaled(row, ratios) + w[-1] for row in rows])
        return w @ w / 2 + np.maximum(0, 1 - np.where(good, 1, -1) * margins).sum()

    near = [loss(weights + draw.normal(0, s, len(weights)) * (weights != 0)) for s in (0.01, 0.1) for _ in range(50)]
    assert loss(weights) < min(near)


RULES = [
    urls.Rule("allow", "com", "/"),
    urls.Rule("block", "bad.com", "/x"),
    urls.Rule("allow", "www.bad.com", "/x/ok"),
]


def test_longest_rule_wins(spark):
    rows = [
        ("https://a.COM/q?x#y", "a.com", "/q", "com/"),
        ("http://m.bad.com/xy", "m.bad.com", "/xy", "bad.com/x"),
        ("http://www.bad.com/x/ok", "www.bad.com", "/x/ok", "www.bad.com/x/ok"),
        ("http://notbad.com/x", "notbad.com", "/x", "com/"),
        ("http://a.com?x", "a.com", "", None),
        ("a.com/x", "", "", None),
        (None, "", "", None),
        ("", "", "", None),
    ]
    frame = spark.createDataFrame([(r[0], "clash") for r in rows], "url string, host string")
    got = urls.judge_urls(frame, RULES).collect()
    assert [(r["url"], r["host"], r["path"], r["rule"]) for r in got] == rows
    assert {r["verdict"] for r in got} <= {"allow", "block"}
    assert urls.judge_urls(frame.where("false"), RULES).count() == 0


def test_models_tell_unruled_urls_apart(spark):
    good = [f"https://site{i}.com/news/story-{i * 7}" for i in range(200)]
    bad = [f"https://win{i}.bad.com/x/casino-{i * 7}" for i in range(200)]
    new = [f"https://other{i}.org/news/story-{i}" for i in range(50)] + [f"https://other{i}.org/x/casino-{i}" for i in range(50)]
    frame = spark.createDataFrame([(u,) for u in good + bad + new], "url string")
    got = {r["url"]: r["verdict"] for r in urls.judge_urls(frame, RULES).collect()}
    assert np.mean([got[u] == ("allow" if "news" in u else "block") for u in new]) > 0.95
