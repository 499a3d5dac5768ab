"""Reproducible Euclidean k-means over a DataFrame of points.

The points never leave the executors.  Each pass is one ``mapInPandas`` over
the (durable) point table that evaluates every model being fitted on a batch
of points with NumPy and emits per-cluster partial sums; a grouped sum merges
them and only the per-cluster totals (at most models x k rows) reach the
driver, which computes the next centroids.  Many fits share each pass: every
k of a sweep, every restart and every point group are batched together.

Results do not depend on row order or partitioning:

* coordinates are summed as integers on a 2^-48 grid and squared distances
  on a 2^-40 grid, both relative to a power of two that no coordinate of the
  group exceeds, so every sum is exact and order-free at any scale;
* seeding is scalable k-means++ (Bahmani et al., 2012, after Arthur and
  Vassilvitskii, 2007): a few passes each draw a batch of points with
  probability proportional to the squared distance to the candidates so
  far, by an exponential race whose random numbers are a hash of (point id,
  seed, step) - the batch is the points with the least ``-log(u) / D``; one
  more pass weights every candidate by the points nearest to it, and
  greedy k-means++ over the weighted candidates (a bounded set, on the
  driver) gives the centre sequence;
* Lloyd iterations (Lloyd, 1982) run until the centroids repeat exactly,
  i.e. a fixed point where every point is nearest its own cluster mean (ties
  go to the lower label).  An empty cluster is moved to the point farthest
  from its centre.  Cost-curve sweeps may stop at the usual tolerance; the
  fit whose labels are used is then run on to the fixed point.

The k-means++ centres are drawn one after another, so the first k centres of
a 29-centre sequence are a k-means++ start for every k <= 29: one seeding
serves the whole sweep.  Each start is first refined by Lloyd iterations on
its weighted candidates, which costs no pass over the data.  A start with
fewer distinct points than k stops early, which caps k at the number of
distinct points.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COORD_SCALE = 2 ** 48      # grid of coordinate sums, relative to the group's largest value
COST_SCALE = 2 ** 40       # grid of squared distances, likewise
SLICE_ROWS = 1024          # points evaluated at once, so that a slice stays in the processor's cache
_LO24 = (1 << 24) - 1
_LO21 = (1 << 21) - 1
_MASK64 = (1 << 64) - 1


@dataclass
class KMeansFit:
    """One converged (or capped) k-means run."""

    group: object
    k: int
    seed: int
    centers: np.ndarray            # k x d
    sizes: list[int]
    cost_units: int                # inertia on the 2^-40 grid
    iterations: int
    converged: bool
    exponent: int = 0              # coordinates are relative to 2 ** exponent

    @property
    def inertia(self) -> float:
        return math.ldexp(self.cost_units / COST_SCALE, 2 * self.exponent)


@dataclass
class Sweep:
    """All runs of a sweep and the best run for each (group, k)."""

    runs: list[KMeansFit] = field(default_factory=list)

    def best(self) -> dict[tuple, KMeansFit]:
        out: dict[tuple, KMeansFit] = {}
        for fit in self.runs:
            key = (fit.group, fit.k)
            cur = out.get(key)
            if cur is None or (fit.cost_units, fit.seed) < (cur.cost_units, cur.seed):
                out[key] = fit
        return out


# ---------------------------------------------------------------- hashing

def _splitmix(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.uint64, copy=True)
    with np.errstate(over="ignore"):
        x += np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        x = x ^ (x >> np.uint64(31))
    return x


def uniform01(ids: np.ndarray, seed: int, step: int) -> np.ndarray:
    """Deterministic uniforms in (0, 1] from (id, seed, step)."""
    salt = np.uint64(((seed * 0x632BE59BD9B4E019) ^ (step * 0x85EBCA77C2B2AE63)) & _MASK64)
    with np.errstate(over="ignore"):
        h = _splitmix(_splitmix(ids.astype(np.int64).view(np.uint64)) ^ salt)
    return ((h >> np.uint64(11)).astype(np.float64) + 1.0) / float(1 << 53)


# ------------------------------------------------------- executor helpers

def _sqdist(X: np.ndarray, C: np.ndarray) -> np.ndarray:
    """Squared distances n x k, summed over dimensions in order (as the
    JVM-side assignment does), so both give identical doubles."""
    out = None
    for j in range(X.shape[1]):
        diff = X[:, j:j + 1] - C[None, :, j]
        sq = diff * diff
        out = sq if out is None else out + sq
    return out


def _nearest(X: np.ndarray, C: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label and squared distance (models x n) of each point's nearest centre,
    ties to the lower label; ``C`` is models x k x d.  One centre of every model
    is compared at a time, with the same doubles as :func:`_sqdist`."""
    columns = np.ascontiguousarray(X.T)
    label = least = None
    for c in range(C.shape[1]):
        dist = None
        for j, x in enumerate(columns):
            diff = x - C[:, c, j, None]
            diff *= diff
            dist = diff if dist is None else np.add(dist, diff, out=dist)
        if least is None:
            label, least = np.zeros(dist.shape, np.int32), dist
        else:
            # the latest centre that is nearer has the highest label so far
            np.maximum(label, np.multiply(dist < least, c, dtype=np.int32), out=label)
            np.minimum(least, dist, out=least)
    return label, least


class _PartialSums:
    """Exact sums over a partition's points for models of one group with the same k."""

    def __init__(self, ids: list[int], centers: list[np.ndarray], exponent: int):
        self.ids, self.C, self.exponent = ids, np.stack(centers), exponent
        R, k, d = self.C.shape
        self.cnt = np.zeros(R * k, np.int64)
        self.coords = np.zeros((2 * d, R * k), np.int64)     # high parts, then low parts
        self.cost = np.zeros((2, R), np.int64)               # high and low part
        self.far = [None] * R

    def add(self, X: np.ndarray, pid: np.ndarray, parts: np.ndarray) -> None:
        """Add a slice of points; ``parts`` holds their coordinates on the grid (2d x n)."""
        R, k, _d = self.C.shape
        label, least = _nearest(X, self.C)
        flat = (label + np.arange(R)[:, None] * k).ravel()   # model-major bins
        self.cnt += np.bincount(flat, minlength=R * k)
        for total, part in zip(self.coords, parts):
            total += np.bincount(flat, weights=np.tile(part, R), minlength=R * k).astype(np.int64)
        dq = np.rint(np.ldexp(least, -2 * self.exponent) * COST_SCALE).astype(np.int64)
        self.cost += (dq >> 21).sum(axis=1), (dq & _LO21).sum(axis=1)
        for r, top in enumerate(dq.max(axis=1).tolist()):
            if self.far[r] is None or top >= self.far[r][0]:
                at = np.flatnonzero(dq[r] == top)
                i = at[np.argmin(pid[at])]                   # smallest id at max
                cand = (top, -int(pid[i]), X[i].tolist())
                if self.far[r] is None or cand[:2] > self.far[r][:2]:
                    self.far[r] = cand


def _lloyd_batches(batches, spec, features, group_col, id_col, exponents):
    """Per-partition partial sums for every model in ``spec``.

    ``spec`` maps group -> list of (model_id, centers), ``exponents`` group ->
    power of two that bounds its coordinates.  Models with the same k are
    evaluated together, a slice of points at a time, so memory depends on
    neither the points nor the size of a batch.  Yields one row per (model,
    cluster) with the count and exact coordinate sums, plus a row with cluster
    -1 holding the model's exact cost and farthest point (largest distance,
    then smallest id).
    """
    d = len(features)
    sums: dict[object, list[_PartialSums]] = {}
    for pdf in batches:
        groups = [(None, pdf)] if group_col is None else list(pdf.groupby(group_col, sort=False))
        for g, sub in groups:
            models = spec.get(g if group_col is not None else None)
            if not models or len(sub) == 0:
                continue
            exponent = exponents[g if group_col is not None else None]
            if g not in sums:
                by_k: dict[int, list] = {}
                for model_id, C in models:
                    by_k.setdefault(C.shape[0], []).append((model_id, C))
                sums[g] = [_PartialSums(*map(list, zip(*group)), exponent) for group in by_k.values()]
            X = sub[list(features)].to_numpy(dtype=np.float64)
            pid = sub[id_col].to_numpy(dtype=np.int64)
            Xq = np.rint(np.ldexp(X.T, -exponent) * COORD_SCALE).astype(np.int64)
            parts = np.concatenate([Xq >> 24, Xq & _LO24]).astype(np.float64)
            for at in range(0, len(pid), SLICE_ROWS):
                part = slice(at, at + SLICE_ROWS)
                for same_k in sums[g]:
                    same_k.add(X[part], pid[part], parts[:, part])
    rows = []
    for same_k in (x for group in sums.values() for x in group):
        k = same_k.C.shape[1]
        for r, model_id in enumerate(same_k.ids):
            for c in range(k):
                rows.append([model_id, c, int(same_k.cnt[r * k + c]), 0, 0, 0, 0]
                            + same_k.coords[:, r * k + c].tolist() + [0.0] * d)
            fd, fpid, fx = same_k.far[r]
            rows.append([model_id, -1, 0, *same_k.cost[:, r].tolist(), fd, fpid] + [0] * (2 * d) + list(fx))
    cols = (["model", "cluster", "cnt", "chi", "clo", "far_d", "far_negid"]
            + [f"shi{j}" for j in range(d)] + [f"slo{j}" for j in range(d)]
            + [f"fx{j}" for j in range(d)])
    if rows:
        yield pd.DataFrame(rows, columns=cols)


def _race_batches(batches, spec, features, group_col, id_col, step, take):
    """Per-partition weighted draw without replacement (an exponential race):
    for each start, the ``take`` points with the least ``-log(u) / D``."""
    d = len(features)
    rows = []
    for pdf in batches:
        groups = [(None, pdf)] if group_col is None else list(pdf.groupby(group_col, sort=False))
        for g, sub in groups:
            starts = spec.get(g if group_col is not None else None)
            if not starts or len(sub) == 0:
                continue
            X = sub[list(features)].to_numpy(dtype=np.float64)
            pid = sub[id_col].to_numpy(dtype=np.int64)
            for start_id, seed, C in starts:
                D = np.ones(len(pid)) if len(C) == 0 else _nearest(X, C[None])[1][0]
                u = uniform01(pid, seed, step)
                pos = D > 0
                if not pos.any():
                    continue
                key = -np.log(u[pos]) / D[pos]
                idx = np.nonzero(pos)[0]
                order = np.lexsort((pid[idx], key))[:take]
                for o in order:
                    i = idx[o]
                    rows.append([start_id, float(key[o]), int(pid[i])] + X[i].tolist())
    if rows:
        yield pd.DataFrame(rows, columns=["start", "race", "pid"] + [f"x{j}" for j in range(d)])


def _weight_batches(batches, spec, features, group_col):
    """Per-partition count of points nearest to each candidate of each start."""
    counts: dict[int, np.ndarray] = {}
    for pdf in batches:
        groups = [(None, pdf)] if group_col is None else list(pdf.groupby(group_col, sort=False))
        for g, sub in groups:
            starts = spec.get(g if group_col is not None else None)
            if not starts or len(sub) == 0:
                continue
            X = sub[list(features)].to_numpy(dtype=np.float64)
            for start_id, C in starts:
                c = np.bincount(_nearest(X, C[None])[0][0], minlength=len(C))
                counts[start_id] = counts.get(start_id, 0) + c
    rows = [[sid, i, int(v)] for sid, arr in counts.items() for i, v in enumerate(arr) if v]
    if rows:
        yield pd.DataFrame(rows, columns=["start", "cand", "cnt"])


def _local_kmeanspp(C: np.ndarray, w: np.ndarray, ids: np.ndarray, seed: int,
                    m: int) -> np.ndarray:
    """Greedy weighted k-means++ over a small candidate set (driver side): of
    several draws, each step takes the one that leaves the least cost."""
    chosen: list[int] = []
    D = np.full(len(C), np.inf)
    for step in range(m):
        weight = w * D if step else w
        pos = weight > 0
        if not pos.any():
            break
        u = uniform01(ids, seed, 1_000 + step)
        key = np.where(pos, -np.log(u) / np.where(pos, weight, 1.0), np.inf)
        draws = np.lexsort((ids, key))[:min(int(pos.sum()), 2 + int(math.log(m)) if step else 1)]
        left = np.minimum(D[:, None], _sqdist(C, C[draws]))
        best = int(np.argmin(w @ left))
        chosen.append(int(draws[best]))
        D = left[:, best]
    return C[chosen]


def _local_lloyd(C: np.ndarray, w: np.ndarray, centers: np.ndarray,
                 iters: int = 50) -> np.ndarray:
    """Weighted Lloyd iterations over the candidate set (driver side)."""
    centers = centers.copy()
    last = None
    for _ in range(iters):
        lab = np.argmin(_sqdist(C, centers), axis=1)
        if last is not None and np.array_equal(lab, last):
            break
        last = lab
        for c in range(len(centers)):
            sel = lab == c
            if w[sel].sum() > 0:
                centers[c] = (C[sel] * w[sel, None]).sum(0) / w[sel].sum()
    return centers


# ----------------------------------------------------------------- driver

class KMeansEngine:
    """Fits many k-means models over one point table.

    ``points`` must hold a unique long id, the feature columns and, when
    ``group_col`` is given, the group each point belongs to (each group is
    clustered on its own).  Pass a durable table: every pass re-reads it.
    """

    def __init__(self, points: DataFrame, features: Sequence[str] = ("x", "y", "z"),
                 id_col: str = "pid", group_col: str | None = None):
        from segmint.session import ship_package

        ship_package(points.sparkSession)
        cols = ([group_col] if group_col else []) + [id_col, *features]
        self.points = points.select(*cols)
        self.features = list(features)
        self.id_col = id_col
        self.group_col = group_col
        self._candidates: dict = {}
        self._spreads: dict | None = None

    # -- seeding
    def _run_race(self, spec: dict, step: int, take: int) -> dict:
        d = len(self.features)
        schema = "start int, race double, pid long, " + ", ".join(f"x{j} double" for j in range(d))
        feats, gcol, idc = self.features, self.group_col, self.id_col
        partial = self.points.mapInPandas(
            lambda it, spec=spec, step=step: _race_batches(it, spec, feats, gcol, idc, step, take),
            schema)
        # each partition sends at most ``take`` rows per start
        best = Window.partitionBy("start").orderBy("race", "pid")
        rows = (partial.withColumn("_r", F.row_number().over(best))
                .filter(F.col("_r") <= take).collect())
        out: dict[int, list] = {}
        for r in rows:
            got = out.setdefault(r["start"], [])
            if len(got) < take:
                got.append((r["pid"], [r[f"x{j}"] for j in range(d)]))
        for got in out.values():
            got.sort(key=lambda item: item[0])
        return out

    def seed(self, groups: Iterable, seeds: Iterable[int], max_centers: int,
             rounds: int = 5, oversample: float = 2.0) -> dict:
        """k-means++ centre sequences ``{(group, seed): array m x d}``, m <= max_centers.

        Scalable k-means++ (Bahmani et al., 2012): one uniform draw, then
        ``rounds`` passes that each draw ``oversample * max_centers`` more
        points with probability proportional to their squared distance to
        the candidates so far; one more pass weights each candidate by the
        points nearest to it, and k-means++ over the weighted candidates
        (a bounded set) gives the centre sequence.
        """
        groups, seeds = list(groups), list(seeds)
        starts = {}
        for g in groups:
            for s in seeds:
                starts[len(starts)] = (g, s)
        d = len(self.features)
        cands = {sid: (np.zeros((0, d)), np.zeros(0, np.int64)) for sid in starts}
        take = max(1, int(math.ceil(oversample * max_centers)))
        for rnd in range(rounds + 1):
            spec: dict = {}
            for sid, (g, s) in starts.items():
                spec.setdefault(g, []).append((sid, s, cands[sid][0]))
            drawn = self._run_race(spec, rnd, 1 if rnd == 0 else take)
            grew = False
            for sid, got in drawn.items():
                if got:
                    grew = True
                    X = np.vstack([cands[sid][0], np.array([x for _p, x in got])])
                    ids = np.concatenate([cands[sid][1], np.array([p for p, _x in got],
                                                                  dtype=np.int64)])
                    cands[sid] = (X, ids)
            if not grew:
                break
        spec = {}
        for sid, (g, s) in starts.items():
            if len(cands[sid][0]):
                spec.setdefault(g, []).append((sid, cands[sid][0]))
        feats, gcol = self.features, self.group_col
        partial = self.points.mapInPandas(
            lambda it, spec=spec: _weight_batches(it, spec, feats, gcol),
            "start int, cand int, cnt long")
        wrows = partial.groupBy("start", "cand").agg(F.sum("cnt").alias("cnt")).collect()
        weights = {sid: np.zeros(len(cands[sid][0])) for sid in starts}
        for r in wrows:
            weights[r["start"]][r["cand"]] += r["cnt"]
        out = {}
        for sid, (g, s) in starts.items():
            X, ids = cands[sid]
            out[(g, s)] = (_local_kmeanspp(X, weights[sid], ids, s, max_centers)
                           if len(X) else np.zeros((0, d)))
            self._candidates[(g, s)] = (X, weights[sid])
        return out

    # -- Lloyd
    def lloyd(self, inits: dict, max_iter: int = 300,
              tol: dict | None = None) -> list[KMeansFit]:
        """Run Lloyd iterations from ``inits`` ``{(group, k, seed): centers}``.

        Without ``tol`` a model stops only at an exact fixed point (or after
        ``max_iter`` passes).  With ``tol`` (``{group: limit}``) it also stops
        once its centres move by at most that squared distance in total, the
        usual k-means stopping rule; its cost is then that of the last pass.
        """
        d = len(self.features)
        models = {}
        for mid, ((g, k, s), C) in enumerate(sorted(inits.items(), key=lambda kv: repr(kv[0]))):
            models[mid] = {"group": g, "k": k, "seed": s, "C": np.array(C, dtype=np.float64),
                           "iters": 0, "done": False, "fit": None}
        schema = ("model int, cluster int, cnt long, chi long, clo long, far_d long, "
                  "far_negid long, "
                  + ", ".join(f"shi{j} long" for j in range(d)) + ", "
                  + ", ".join(f"slo{j} long" for j in range(d)) + ", "
                  + ", ".join(f"fx{j} double" for j in range(d)))
        sums = ([F.sum(c).alias(c) for c in ["cnt", "chi", "clo"]]
                + [F.sum(f"shi{j}").alias(f"shi{j}") for j in range(d)]
                + [F.sum(f"slo{j}").alias(f"slo{j}") for j in range(d)]
                + [F.max(F.struct("far_d", "far_negid", *[f"fx{j}" for j in range(d)]))
                   .alias("far")])
        exponents = {g: exponent for g, (exponent, _variance) in self._spread().items()}
        for _ in range(max_iter + 1):
            active = [m for m, v in models.items() if not v["done"]]
            if not active:
                break
            spec: dict = {}
            for m in active:
                spec.setdefault(models[m]["group"], []).append((m, models[m]["C"]))
            feats, gcol, idc = self.features, self.group_col, self.id_col
            partial = self.points.mapInPandas(
                lambda it, spec=spec: _lloyd_batches(it, spec, feats, gcol, idc, exponents), schema)
            per: dict = {}
            for r in partial.groupBy("model", "cluster").agg(*sums).collect():
                per.setdefault(r["model"], {})[r["cluster"]] = r
            for m in active:
                v = models[m]
                k = v["k"]
                got = per.get(m, {})
                cnt = [got[c]["cnt"] if c in got else 0 for c in range(k)]
                cost = (got[-1]["chi"] << 21) + got[-1]["clo"] if got else 0
                new = v["C"].copy()
                for c in range(k):
                    if cnt[c] > 0:
                        for j in range(d):
                            total = (got[c][f"shi{j}"] << 24) + got[c][f"slo{j}"]
                            new[c, j] = math.ldexp(float(Fraction(total, cnt[c] * COORD_SCALE)),
                                                   exponents[v["group"]])
                empties = [c for c in range(k) if cnt[c] == 0]
                if empties and -1 in got and got[-1]["far"] is not None:
                    far = got[-1]["far"]
                    new[empties[0]] = [far[f"fx{j}"] for j in range(d)]
                v["iters"] += 1
                fixed = not empties and np.array_equal(new, v["C"])
                close = (tol is not None and not empties
                         and float(((new - v["C"]) ** 2).sum()) <= tol.get(v["group"], 0.0))
                if fixed or close or v["iters"] > max_iter:
                    v["done"] = True
                    v["fit"] = KMeansFit(v["group"], k, v["seed"], v["C"].copy(), cnt, cost,
                                         v["iters"], fixed, exponents.get(v["group"], 0))
                else:
                    v["C"] = new
        return [v["fit"] for v in models.values()]

    def _spread(self) -> dict:
        """Per group: the least exponent of two that bounds its coordinates, and
        the mean feature variance."""
        if self._spreads is None:
            group = F.col(self.group_col) if self.group_col else F.lit(None)
            variance = sum((F.var_pop(f) for f in self.features), F.lit(0.0)) / len(self.features)
            reach = F.greatest(F.lit(0.0), *[F.max(F.abs(f)) for f in self.features])
            rows = self.points.groupBy(group.alias("g")).agg(reach.alias("reach"),
                                                             variance.alias("variance")).collect()
            self._spreads = {}
            for r in rows:
                mantissa, exponent = math.frexp(r["reach"])
                self._spreads[r["g"]] = (exponent - (mantissa == 0.5), r["variance"])
        return self._spreads

    def tolerance(self, rel: float = 1e-4) -> dict:
        """Per group: ``rel`` times the mean feature variance (the usual
        k-means stopping threshold on the total squared centre shift)."""
        return {g: rel * variance for g, (_exponent, variance) in self._spread().items()}

    def sweep(self, groups: Iterable, ks: Iterable[int], seeds: Iterable[int],
              max_iter: int = 300, exact: bool = True) -> Sweep:
        """Fit every k in ``ks`` from every seed, for every group.

        One seeding serves all k (prefixes of the centre sequence).  Each
        start is first refined on its weighted candidates, which costs no
        pass over the data, then Lloyd passes run over all points.  With
        ``exact=False`` fits stop at the usual tolerance; otherwise they run
        to an exact fixed point.
        """
        groups, ks, seeds = list(groups), sorted(set(ks)), list(seeds)
        seqs = self.seed(groups, seeds, max(ks))
        inits = {}
        for (g, s), seq in seqs.items():
            X, w = self._candidates.get((g, s), (None, None))
            for k in ks:
                if k <= len(seq):
                    start = seq[:k]
                    if X is not None and len(X) >= k:
                        start = _local_lloyd(X, w, start)
                    inits[(g, k, s)] = start
        tol = None if exact else self.tolerance()
        return Sweep(self.lloyd(inits, max_iter, tol))

    def refine(self, fit: KMeansFit, max_iter: int = 300) -> KMeansFit:
        """Continue one fit to an exact fixed point."""
        if fit.converged:
            return fit
        done = self.lloyd({(fit.group, fit.k, fit.seed): fit.centers}, max_iter)[0]
        done.iterations += fit.iterations
        return done


def nearest_center(features: Sequence[str], centers: np.ndarray) -> tuple[Column, Column]:
    """(label, squared distance) of the nearest centre, ties to the lower label,
    as JVM-side expressions over the feature columns."""
    cands = []
    for i, c in enumerate(np.asarray(centers, dtype=np.float64)):
        dist = None
        for j, f in enumerate(features):
            diff = F.col(f) - F.lit(float(c[j]))
            sq = diff * diff
            dist = sq if dist is None else dist + sq
        cands.append(F.struct(dist.alias("d"), F.lit(i).alias("c")))
    best = cands[0] if len(cands) == 1 else F.least(*cands)
    return best["c"].cast("int"), best["d"]


def assign_clusters(points: DataFrame, centers: np.ndarray,
                    features: Sequence[str] = ("x", "y", "z"),
                    label: str = "cluster", distance: str | None = None) -> DataFrame:
    """Label each point with its nearest centre (a narrow projection)."""
    lab, dist = nearest_center(features, centers)
    out = points.withColumn(label, lab)
    if distance:
        out = out.withColumn(distance, dist)
    return out


def assign_by_group(points: DataFrame, centers_by_group: dict, group_col: str,
                    features: Sequence[str] = ("x", "y", "z"),
                    label: str = "cluster") -> DataFrame:
    """Label points of each group with the nearest centre of that group."""
    expr = None
    for g, C in centers_by_group.items():
        lab, _ = nearest_center(features, C)
        cond = F.col(group_col) == F.lit(g)
        expr = F.when(cond, lab) if expr is None else expr.when(cond, lab)
    return points.withColumn(label, expr if expr is not None else F.lit(None).cast("int"))
