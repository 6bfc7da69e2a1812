"""Accept or reject URLs by rules, and where none fits by what rejected URLs look like.

Two character models, one of accepted and one of rejected URLs, give each URL a likelihood.
They are Markov models of variable order: each context's estimate is smoothed with that of the
next shorter one.  The difference of the log-likelihoods per character decides, against a
threshold set on URLs that the models did not see.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tablelearn.llm.common import settled
from tablelearn.llm.pages import host_of

ORDER = 6
BITS = 18
SIZE = 1 << BITS


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for a host with its subdomains and the start of a path."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


class Rules:
    """Finds the longest rule for a URL (equally long: block first, then by name)."""

    def __init__(self, rules: list[Rule]):
        self.hosts: dict[str, list[Rule]] = {}
        for rule in sorted(rules, key=lambda r: (-len(r.name), r.verdict != "block", r.name)):
            self.hosts.setdefault(rule.host, []).append(rule)

    def find(self, host: str, path: str) -> Rule | None:
        labels = host.split(".")
        best = None
        for i in range(len(labels)):
            for rule in self.hosts.get(".".join(labels[i:]), ()):
                if path.startswith(rule.path):
                    if best is None or len(rule.name) > len(best.name):
                        best = rule
                    break
        return best


def gram_buckets(url: str) -> list[np.ndarray]:
    """For each length from 1 to ``ORDER``, the bucket of the gram that ends at each character.

    The URL is padded in front, so its first characters have full contexts too.
    """
    codes = np.frombuffer(("\n" * ORDER + url + "\n").encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    out, grams = [], np.zeros(len(codes), np.uint64)
    with np.errstate(over="ignore"):
        for length in range(1, ORDER + 1):
            # add the character that stands length - 1 places before the last one
            back = np.concatenate((np.zeros(length - 1, np.uint64), codes[: len(codes) - length + 1]))
            grams = (grams ^ back) * np.uint64(0x9E3779B97F4A7C15)
            grams = grams ^ (grams >> np.uint64(29))
            out.append(((grams + np.uint64(length)) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - BITS))
    return out


@dataclass(frozen=True)
class UrlModel:
    """Counts of accepted (row 0) and rejected URLs' grams by bucket, and the threshold."""

    counts: np.ndarray
    threshold: float

    def difference(self, url: str | None) -> float:
        """Log-likelihood per character as an accepted URL, less that as a rejected one."""
        if not url:
            return 0.0
        buckets = gram_buckets(url)
        totals = self.counts.sum(1) / ORDER + 1
        chance = np.full((2, len(buckets[0])), 1 / 256)
        for length, grams in enumerate(buckets):
            seen = self.counts[:, grams]
            if length:
                before = self.counts[:, buckets[length - 1]]
                context = np.concatenate((before[:, :1], before[:, :-1]), axis=1)
                context = np.maximum(context, seen)
            else:
                context = np.broadcast_to(totals[:, None], seen.shape)
            chance = (seen + 2 * chance) / (context + 2)
        logs = np.log(chance[:, ORDER:])
        return float((logs[0] - logs[1]).mean())


def learn_urls(labelled: DataFrame) -> UrlModel:
    """Learn from all rows of ``url`` and ``rejected`` (boolean); equal URLs count once.

    Four fifths of the URLs are counted, the rest set the threshold at the best mean of both
    kinds' hit rates.  If a kind is missing, the threshold accepts every URL.
    """
    rows = settled(labelled.where("url is not null and rejected is not null").select("url", "rejected").distinct())
    apart = F.pmod(F.xxhash64("url"), F.lit(5)) == 0

    def count(frames):
        total = np.zeros((2, SIZE), np.int64)
        for frame in frames:
            for url, rejected in zip(frame["url"], frame["rejected"]):
                for grams in gram_buckets(url):
                    np.add.at(total[int(rejected)], grams[ORDER:], 1)
        kind, bucket = total.nonzero()
        yield pd.DataFrame({"kind": kind, "bucket": bucket, "n": total[kind, bucket]})

    found = rows.where(~apart).mapInPandas(count, "kind int, bucket int, n long")
    counts = np.zeros((2, SIZE), np.float64)
    summed = found.groupBy("kind", "bucket").agg(F.sum("n").alias("n")).toPandas()  # at most 2 * SIZE rows
    counts[summed["kind"], summed["bucket"]] = summed["n"]
    if not counts.any(1).all():
        return UrlModel(counts, -np.inf)
    steps = difference_of(rows.where(apart), UrlModel(counts, 0.0), "url")
    steps = steps.groupBy(F.round("difference", 2).alias("at"), "rejected").count().toPandas()
    return UrlModel(counts, best_threshold(steps))


def best_threshold(steps: pd.DataFrame) -> float:
    """The difference from which on a URL should be accepted, in the middle of the best gap.

    With only one kind of URL it is 0.
    """
    table = steps.pivot_table(index="at", columns="rejected", values="count", aggfunc="sum", fill_value=0).sort_index()
    if len(table.columns) < 2:
        return 0.0
    rejected_below = (table[True].cumsum() - table[True]) / table[True].sum()
    accepted_from = 1 - (table[False].cumsum() - table[False]) / table[False].sum()
    best = int(np.argmax((rejected_below + accepted_from).to_numpy()))
    return float(table.index[max(best - 1, 0) : best + 1].to_numpy().mean())


def difference_of(urls: DataFrame, model: UrlModel, url: str) -> DataFrame:
    """``urls`` with ``difference``, the models' log-likelihood difference per character."""
    shared = urls.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def difference(values: pd.Series) -> pd.Series:
        return pd.Series([shared.value.difference(v) for v in values], dtype="float64")

    return urls.withColumn("difference", difference(F.col(url)))


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``difference`` and ``verdict``.

    These columns are replaced if they exist.  The longest fitting rule decides; the URLs that
    have one teach the models, which decide on the rest.  A null URL, or one without ``://``,
    has an empty host and path; a null or empty one has a difference of 0.
    """
    finder = Rules(rules)

    @F.pandas_udf("rule string, verdict string")
    def find(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = [finder.find(h, p) for h, p in zip(hosts, paths)]
        return pd.DataFrame({"rule": [r and r.name for r in found], "verdict": [r and r.verdict for r in found]}, dtype=object)

    path = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^(?s).*?://[^/?#]*([^?#]*)", 1)
    ruled = pages.withColumn("host", host_of(pages[url])).withColumn("path", path)
    ruled = ruled.withColumn("rule", find("host", "path"))
    known = ruled.where("rule.verdict is not null")
    model = learn_urls(known.select(F.col(url).alias("url"), (F.col("rule.verdict") == "block").alias("rejected")))
    judged = difference_of(ruled, model, url)
    own = F.when(F.col("difference") >= model.threshold, "allow").otherwise("block")
    return judged.withColumn("verdict", F.coalesce("rule.verdict", own)).withColumn("rule", F.col("rule.rule"))
