"""A distributed isolation forest (Liu, Ting and Zhou, "Isolation Forest", ICDM 2008).

Training never moves the readings to one place:

1. Each tree takes the ``sample_size`` eligible rows with the smallest hash of
   (seed, tree, key): a uniform sample of all rows without replacement, the
   same on any partitioning. A row is copied only for the trees whose hash of
   it falls under a bound, a few thousand copies in all.
2. ``groupBy(tree).applyInPandas`` grows every tree in parallel (at most 256
   rows each) into a node table of at most 511 nodes per tree.

Scoring doesn't walk trees. Hour and weekday have 168 combinations, and for each
of them the score is a step function of kWh that changes only where some tree
splits. These steps are worked out once per forest (some 10 MB), and a reading's
score is then one search in a sorted array. The score threshold is a quantile
sketch over all scored rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.columns import day_of_week, hour_of_day, is_number
from meterflow.session import work_dir
from meterflow.sources.store import written

FEATURES = ["kwh", "hour", "day_of_week"]
KEY = ["mpan_id", "interval_start_ts"]
EULER_GAMMA = 0.5772156649
NODE_SCHEMA = "tree int, node int, feature int, split double, size long"
HASH_SCALE = float(2**53)


def model_features(latest: DataFrame) -> DataFrame:
    """The model's unscaled features: kWh, UTC hour and UTC weekday (Sunday = 1)."""
    return latest.select("mpan_id", "interval_start_ts", "kwh", hour_of_day("interval_start_ts").alias("hour"),
                         day_of_week("interval_start_ts").alias("day_of_week"))


def eligible(features: DataFrame) -> DataFrame:
    """Rows whose three features are all present and not NaN."""
    return features.filter(is_number("kwh") & F.col("hour").isNotNull() & F.col("day_of_week").isNotNull())


def average_path(n) -> float | np.ndarray:
    """c(n): average path length of an unsuccessful search in a binary search tree of n points."""
    n = np.asarray(n, dtype="float64")
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out if out.shape else float(out)


def _uniform(*cols) -> F.Column:
    """A hash of the columns mapped to [0, 1)."""
    return F.pmod(F.xxhash64(*cols), F.lit(2**53)).cast("double") / F.lit(HASH_SCALE)


def tree_samples(rows: DataFrame, n: int, trees: int, sample_size: int, seed: int,
                 bound: float | None = None) -> DataFrame:
    """``min(sample_size, n)`` rows per tree, those with the smallest per-tree hashes among all rows.

    Each row's key is hashed once and rehashed with every tree number; only the trees whose hash
    falls under ``bound`` get a copy of the row, so every row can reach every tree and few are copied.
    """
    if bound is None:
        bound = min(1.0, 4.0 * sample_size / max(n, 1) + 1e-9)
    key = F.xxhash64(F.lit(seed), *KEY)
    # Most rows are drawn by no tree. Their least hash tells, and unlike the filter over trees below it is compiled.
    least = F.least(F.lit(1.0), *(_uniform(key, F.lit(t)) for t in range(trees)))
    keyed = (rows if bound >= 1 else rows.filter(least < F.lit(bound))).withColumn("_k", key)
    chosen = F.filter(F.sequence(F.lit(0), F.lit(trees - 1)), lambda t: _uniform(F.col("_k"), t) < F.lit(bound))
    draws = (keyed.select(*FEATURES, "_k", F.explode(chosen).alias("tree"))
             .withColumn("_u", _uniform(F.col("_k"), F.col("tree"))))
    w = Window.partitionBy("tree").orderBy("_u", "_k")
    ranked = draws.select("tree", *FEATURES, F.row_number().over(w).alias("_r"))
    return ranked.filter(F.col("_r") <= sample_size).drop("_r")


def _draw(rows: DataFrame, n: int, trees: int, sample_size: int, seed: int, path: str, bound: float | None = None) -> DataFrame:
    """The samples of all trees, written to ``path``.

    The hashes of a row make a long method, which the JVM would interpret; with this limit Spark splits it up.
    """
    conf, limit = rows.sparkSession.conf, "spark.sql.codegen.hugeMethodLimit"
    before = conf.get(limit)
    conf.set(limit, "8000")
    try:
        return written(tree_samples(rows, n, trees, sample_size, seed, bound), path)
    finally:
        conf.set(limit, before)


def _grow(seed: int, max_depth: int):
    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng([seed, tree])
        x = pdf[FEATURES].to_numpy(dtype="float64")
        rows = []
        stack = [(0, np.arange(len(x)), 0)]
        while stack:
            node, idx, depth = stack.pop()
            pts = x[idx]
            lo, hi = pts.min(axis=0), pts.max(axis=0)
            varied = np.flatnonzero(hi > lo)
            if depth >= max_depth or len(idx) <= 1 or varied.size == 0:
                rows.append((tree, node, -1, float("nan"), len(idx)))
                continue
            f = int(rng.choice(varied))
            split = float(rng.uniform(lo[f], hi[f]))
            left = pts[:, f] < split
            if left.all() or not left.any():
                split = float(hi[f])
                left = pts[:, f] < split
            rows.append((tree, node, f, split, len(idx)))
            stack.append((2 * node + 1, idx[left], depth + 1))
            stack.append((2 * node + 2, idx[~left], depth + 1))
        return pd.DataFrame(rows, columns=["tree", "node", "feature", "split", "size"])
    return grow


def grow_forest(samples: DataFrame, seed: int, max_depth: int) -> DataFrame:
    """Grow every tree in parallel: one group per tree, at most ``sample_size`` rows each."""
    return samples.groupBy("tree").applyInPandas(_grow(seed, max_depth), NODE_SCHEMA)


@dataclass
class Forest:
    """Dense node arrays of a fitted forest (heap layout: children of i are 2i+1 and 2i+2)."""
    feature: np.ndarray
    split: np.ndarray
    leaf_path: np.ndarray
    sample_size: int
    max_depth: int

    @classmethod
    def from_nodes(cls, nodes: pd.DataFrame, sample_size: int, max_depth: int) -> Forest:
        trees = int(nodes["tree"].max()) + 1
        width = 2 ** (max_depth + 1) - 1
        feature = np.full((trees, width), -1, dtype="int64")
        split = np.zeros((trees, width))
        leaf_path = np.zeros((trees, width))
        t, n = nodes["tree"].to_numpy(), nodes["node"].to_numpy()
        feature[t, n] = nodes["feature"].to_numpy()
        split[t, n] = np.nan_to_num(nodes["split"].to_numpy())
        depth = np.floor(np.log2(n + 1))
        leaf = nodes["feature"].to_numpy() < 0
        leaf_path[t[leaf], n[leaf]] = depth[leaf] + average_path(nodes["size"].to_numpy()[leaf])
        return cls(feature, split, leaf_path, sample_size, max_depth)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Anomaly scores in (0, 1] for an (n, 3) feature matrix, by walking every tree; higher is stranger."""
        total = np.zeros(len(x))
        for tree in range(len(self.feature)):
            total += self.path_lengths(tree, x)
        return np.power(2.0, -(total / len(self.feature)) / average_path(self.sample_size))

    def path_lengths(self, tree: int, x: np.ndarray) -> np.ndarray:
        """How far each row of a feature matrix gets in a tree."""
        rows, node = np.arange(len(x)), np.zeros(len(x), dtype="int64")
        for _ in range(self.max_depth):
            feature = self.feature[tree, node]
            inner = feature >= 0
            left = x[rows, np.where(inner, feature, 0)] < self.split[tree, node]
            node = np.where(inner, 2 * node + np.where(left, 1, 2), node)
        return self.leaf_path[tree, node]

    def steps(self) -> tuple[np.ndarray, np.ndarray]:
        """All kWh splits in order, and the score between them for each hour and weekday.

        Row ``7 * hour + day_of_week - 1`` of the scores holds one value below the first split and one from each
        split on. Trees are summed in the order of ``score``, so both give the same numbers.
        """
        of_tree = [np.unique(self.split[tree][self.feature[tree] == 0]) for tree in range(len(self.feature))]
        splits = np.unique(np.concatenate(of_tree))
        total = np.zeros((24 * 7, len(splits) + 1))
        hours, days = np.repeat(np.arange(24), 7), np.tile(np.arange(1, 8), 24)
        for tree, own in enumerate(of_tree):
            kwh = np.r_[-np.inf, own]
            grid = np.stack([np.tile(kwh, len(hours)), np.repeat(hours, len(kwh)), np.repeat(days, len(kwh))], axis=1)
            lengths = self.path_lengths(tree, grid).reshape(len(hours), -1)
            total += lengths[:, np.searchsorted(own, np.r_[-np.inf, splits], "right")]
        return splits, np.power(2.0, -(total / len(self.feature)) / average_path(self.sample_size))


def score_frame(features: DataFrame, forest: Forest, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``features`` (whose rows must be eligible) with their ``anomaly_score``.

    Only NumPy arrays are sent to the workers, which need nothing beyond NumPy and pandas.
    """
    steps = features.sparkSession.sparkContext.broadcast(forest.steps())

    @F.pandas_udf("double")
    def score(kwh: pd.Series, hour: pd.Series, day_of_week: pd.Series) -> pd.Series:
        splits, scores = steps.value
        return pd.Series(scores[7 * hour.to_numpy() + day_of_week.to_numpy() - 1,
                                np.searchsorted(splits, kwh.to_numpy(), "right")])

    return features.select(*keep, score(*FEATURES).alias("anomaly_score"))


@dataclass
class FitResult:
    nodes: pd.DataFrame
    forest: Forest
    training_rows: int
    sample_size: int
    threshold: float


def fit_forest(features: DataFrame, trees: int = 100, sample_size: int = 256, seed: int = 42,
               contamination: float = 0.01, max_depth: int | None = None,
               quantile_accuracy: int = 100_000) -> FitResult:
    """Fit one fleet-wide forest on eligible rows and fix its score threshold.

    The threshold is the (1 - contamination) quantile of the scores of all
    eligible rows, from Spark's mergeable quantile sketch.

    The features are read for the count, the sample and the threshold: pass
    stored ones, so that they are worked out once.
    """
    folder = work_dir(features.sparkSession, "training")
    rows = eligible(features).select(*KEY, *FEATURES)
    n = rows.count()
    if n < 2:
        raise ValueError(f"need at least two eligible rows to fit a forest, got {n}")
    psi = min(sample_size, n)
    depth = max_depth or max(1, math.ceil(math.log2(sample_size)))
    samples = _draw(rows, n, trees, psi, seed, f"{folder}/samples")
    full = samples.groupBy("tree").count().filter(F.col("count") == psi).count()
    if full < trees:
        # A per-tree hash bound left a tree short: redraw without a bound.
        samples = _draw(rows, n, trees, psi, seed, f"{folder}/all-samples", bound=1.0)
    # At most trees x 511 rows: the fitted forest is small enough to hold on the driver.
    node_rows = grow_forest(samples, seed, depth).toPandas()
    forest = Forest.from_nodes(node_rows, psi, depth)
    scored = score_frame(rows, forest, KEY)
    threshold = scored.agg(F.percentile_approx("anomaly_score", 1.0 - contamination, quantile_accuracy)
                           .alias("t")).first()["t"]
    return FitResult(node_rows, forest, n, psi, float(threshold))
