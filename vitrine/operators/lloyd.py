"""Lloyd rounds of k-means over weighted points, for several sets of centers at once.

A round assigns every point to its nearest center in each set and returns the
means of what was assigned. Tasks send one row per center, so rounds cost one
pass over the points however many starts or cluster counts are compared.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Centers = list[list[float]]
_SUMS = "set int, cluster int, weight double, cost double, moved bigint, sums array<double>"


def squared_distances(points: np.ndarray, centers: Centers) -> np.ndarray:
    return sum((points[:, [i]] - np.asarray(centers)[:, i]) ** 2 for i in range(points.shape[1]))


def assigned_sums(points: DataFrame, features: list[str], sets: list[Centers], before: list[Centers]) -> dict[int, dict]:
    """Per set and cluster: the points' mean and weight, their squared distances, and how many had
    another cluster under the centers ``before``. ``points`` has the features and ``weight``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            x = np.column_stack([batch.column(f).to_numpy() for f in features])
            weight = batch.column("weight").to_numpy().astype(float)
            for number, (centers, old) in enumerate(zip(sets, before)):
                distances = squared_distances(x, centers)
                label = distances.argmin(axis=1)
                moved = label != squared_distances(x, old).argmin(axis=1)
                rows = np.column_stack([weight, weight * distances.min(axis=1), moved, x * weight[:, None]])
                for cluster in np.unique(label):
                    key = number, int(cluster)
                    total[key] = total.get(key, 0.0) + rows[label == cluster].sum(axis=0)
        if total:
            keys, sums = zip(*total.items())
            sums = np.array(sums)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(k, pa.int32()) for k in zip(*keys)), pa.array(sums[:, 0]), pa.array(sums[:, 1]),
                 pa.array(sums[:, 2].astype(np.int64)), pa.array(list(sums[:, 3:]))],
                names=["set", "cluster", "weight", "cost", "moved", "sums"])

    each = [F.sum(F.col("sums")[i]).alias(f) for i, f in enumerate(features)]
    rows = points.select("weight", *features).mapInArrow(run, _SUMS).groupBy("set", "cluster").agg(
        *[F.sum(c).alias(c) for c in ("weight", "cost", "moved")], *each).collect()  # one row per center
    found: dict[int, dict] = {number: {"means": {}, "cost": 0.0, "moved": 0} for number in range(len(sets))}
    for r in sorted(rows, key=lambda r: (r["set"], r["cluster"])):
        own = found[r["set"]]
        own["means"][r["cluster"]] = [r[f] / r["weight"] for f in features]
        own["cost"] += r["cost"]
        own["moved"] += r["moved"]
    return found


def first_centers(sample: np.ndarray, weights: np.ndarray, k: int, seed: int) -> Centers:
    """``k`` different points drawn with odds that grow with weight and squared distance to those drawn before."""
    draw = np.random.default_rng(seed)
    odds, chosen = weights.astype(float), []
    nearest = np.full(len(sample), np.inf)
    for _ in range(k):
        chosen.append(sample[draw.choice(len(sample), p=odds / odds.sum())].tolist())
        nearest = np.minimum(nearest, squared_distances(sample, chosen[-1:])[:, 0])
        odds = weights * nearest
    return chosen


def _farthest(points: DataFrame, features: list[str], centers: Centers) -> list[float]:
    """The point farthest from its nearest center; of equal ones the one that sorts first."""
    squares = [sum((F.col(f) - v) ** 2 for f, v in zip(features, c)) for c in centers]
    row = points.orderBy((F.least(*squares) if len(squares) > 1 else squares[0]).desc(), *features).first()
    return [row[f] for f in features]


def settle(points: DataFrame, features: list[str], starts: list[Centers], rounds: int) -> list[tuple[float, Centers]]:
    """Move every set of centers until no point changes cluster: its cost (sum of squared distances) and centers.

    An emptied cluster restarts at the point farthest from its nearest center. Sets that
    still move after ``rounds`` rounds are an error, never a partial result.
    """
    done: dict[int, tuple[float, Centers]] = {}
    moving = {i: (centers, centers) for i, centers in enumerate(starts)}
    for turn in range(rounds):
        found = assigned_sums(points, features, [c for c, _ in moving.values()], [old for _, old in moving.values()])
        for (i, (centers, _)), own in zip(list(moving.items()), found.values()):
            empty = [c for c in range(len(centers)) if c not in own["means"]]
            if turn and not own["moved"] and not empty:
                done[i] = own["cost"], centers
                del moving[i]
                continue
            means = [own["means"].get(c) for c in range(len(centers))]
            for c in empty:
                means[c] = _farthest(points, features, [m for m in means if m])
            moving[i] = means, centers
        if not moving:
            return [done[i] for i in range(len(starts))]
    raise RuntimeError(f"points still change clusters after {rounds} rounds")
