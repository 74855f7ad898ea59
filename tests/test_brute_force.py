"""Silhouettes against a brute-force pairwise computation on small random clusterings."""

import hashlib

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ratecluster.operators import silhouette

SCHEMA = "point_id BIGINT, features ARRAY<DOUBLE>, cluster INT"


def u(seed, pid):
    return int(hashlib.md5(f"{seed}:{pid}".encode()).hexdigest()[:8], 16) / 2 ** 32


def brute(points, labels, ids, t, seed):
    """Sampled and exact scores by comparing every pair, as the definitions state."""
    labels = np.asarray(labels)
    clusters = sorted(set(labels.tolist()))
    size = {c: int((labels == c).sum()) for c in clusters}
    sampled = np.array([u(seed, i) < min(t / size[c], 1.0) for i, c in zip(ids, labels)])
    sq = ((points[:, None, :] - points[None, :, :]) ** 2).sum(-1)

    def score(rows, members, div, include_self=True):
        out = []
        for p in rows:
            m = {}
            for c in clusters:
                mask = members & (labels == c)
                m[c] = sq[p, mask].sum() / div(c) if div(c) else 0.0
            own = labels[p]
            if len(clusters) < 2:
                out.append(None)
                continue
            if include_self:
                a = m[own]
            else:
                a = sq[p, labels == own].sum() / (size[own] - 1) if size[own] > 1 else 0.0
            b = min(m[c] for c in clusters if c != own)
            if not include_self and size[own] == 1:
                out.append(0.0)
            elif a == 0 and b == 0:
                out.append(0.0)
            else:
                out.append((b - a) / max(a, b))
        return out

    every = np.ones(len(labels), bool)
    approx = score(range(len(labels)), sampled, lambda c: min(size[c], t))
    sample = score(np.flatnonzero(sampled), sampled, lambda c: min(size[c], t))
    exact = score(range(len(labels)), every, lambda c: size[c])
    without = score(range(len(labels)), every, lambda c: size[c], include_self=False)
    s_size = {c: int((sampled & (labels == c)).sum()) for c in clusters}
    s_clusters = [c for c in clusters if s_size[c] > 0]
    of_sample = []
    for p in np.flatnonzero(sampled):
        if len(s_clusters) < 2:
            of_sample.append(None)
            continue
        m = {c: sq[p, sampled & (labels == c)].sum() / s_size[c] for c in s_clusters}
        a = m[labels[p]]
        b = min(m[c] for c in s_clusters if c != labels[p])
        of_sample.append(0.0 if a == 0 and b == 0 else (b - a) / max(a, b))

    def mean(xs):
        xs = [x for x in xs if x is not None]
        return float(np.mean(xs)) if xs else None

    return {"approx": mean(approx), "sample": mean(sample), "exact": mean(exact),
            "without": mean(without), "of_sample": mean(of_sample), "n_sampled": int(sampled.sum())}


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))


clusterings = st.lists(
    st.tuples(st.sampled_from([0.0, 1.0, 2.5, -3.0, 10.0]), st.sampled_from([0.0, 0.5, 7.0]),
              st.sampled_from([0, 1, 2, 5])),
    min_size=1, max_size=14,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=clusterings, t=st.integers(1, 4), seed=st.integers(0, 3))
def test_every_score_matches_brute_force(spark, rows, t, seed):
    ids = [7 * i + 3 for i in range(len(rows))]
    points = np.array([[x, y] for x, y, _ in rows], dtype=float)
    labels = [c for _, _, c in rows]
    cl = spark.createDataFrame([(i, [x, y], c) for i, (x, y, c) in zip(ids, rows)], SCHEMA)
    want = brute(points, labels, ids, t, seed)
    ev = silhouette.evaluate_draws(cl, [(t, seed)]).first()
    assert close(ev["approx_silhouette"], want["approx"])
    assert close(ev["sample_silhouette"], want["sample"])
    assert ev["n_sampled"] == want["n_sampled"]
    assert close(silhouette.exact_silhouette(cl).first()["silhouette"], want["exact"])
    assert close(silhouette.exact_silhouette(cl, include_self=False).first()["silhouette"], want["without"])
    assert close(silhouette.exact_silhouette_of_sample(cl, t, seed).first()["silhouette"], want["of_sample"])


def test_randomized_kmeans_queries_hold_their_shape(spark, sf001):
    from ratecluster.operators import kmeans
    from ratecluster.plans import kmeans_jobs
    from ratecluster.sources import tables

    fitted = kmeans_jobs.fit_kmeans(spark, sf001, k=4).collect()
    valid = kmeans.valid_points(tables.pickup_points(spark, sf001)).count()
    assert len(fitted) == 4 and sum(r["size"] for r in fitted) == valid
    sweep = kmeans_jobs.cluster_count_sweep_from_lines(spark, sf001, kstart=2, h=3, m=300).collect()
    assert [r["k"] for r in sweep] == [2, 3, 4]
    assert sum(r["best"] for r in sweep) == 1
    assert all(-1 <= r["silhouette"] <= 1 for r in sweep)
