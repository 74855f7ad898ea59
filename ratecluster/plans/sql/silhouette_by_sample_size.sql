-- Pairwise sampled scores for t = 5, 10, 20, 50, 100, 200 (seed 42) against the exact score.
WITH sizes AS (SELECT cluster, count(*) AS size FROM clustered_pickups GROUP BY cluster),
ts AS (SELECT unnest([5, 10, 20, 50, 100, 200]) AS t),
sample AS (SELECT ts.t, c.point_id, c.features, c.cluster FROM clustered_pickups c JOIN sizes s USING (cluster) CROSS JOIN ts
           WHERE ('0x' || substr(md5('42:' || c.point_id), 1, 8))::BIGINT / 4294967296.0 < least(ts.t / s.size, 1.0)),
dsum AS (SELECT q.t, p.point_id, q.cluster AS tc, sum(((p.features[1] - q.features[1]) * (p.features[1] - q.features[1]) + (p.features[2] - q.features[2]) * (p.features[2] - q.features[2]))) AS d FROM clustered_pickups p, sample q GROUP BY 1, 2, 3),
mj AS (SELECT ts.t, p.point_id, p.cluster, z.cluster AS tc, coalesce(dsum.d, 0.0) / least(z.size, ts.t) AS m
       FROM clustered_pickups p CROSS JOIN sizes z CROSS JOIN ts
       LEFT JOIN dsum ON dsum.t = ts.t AND dsum.point_id = p.point_id AND dsum.tc = z.cluster),
ab AS (SELECT t, point_id, cluster, max(m) FILTER (WHERE tc = cluster) AS a,
              min(m) FILTER (WHERE tc <> cluster) AS b FROM mj GROUP BY t, point_id, cluster),
sv AS (SELECT *, CASE WHEN b IS NULL THEN NULL WHEN a = 0 AND b = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END AS s FROM ab),
per_t AS (SELECT t, avg(s) AS approx_silhouette,
                 avg(s) FILTER (WHERE (t, point_id) IN (SELECT (t, point_id) FROM sample)) AS sample_silhouette
          FROM sv GROUP BY t),
edsum AS (SELECT p.point_id, q.cluster AS tc, sum(((p.features[1] - q.features[1]) * (p.features[1] - q.features[1]) + (p.features[2] - q.features[2]) * (p.features[2] - q.features[2]))) AS d FROM clustered_pickups p, clustered_pickups q GROUP BY 1, 2),
emj AS (SELECT p.point_id, p.cluster, z.cluster AS tc, coalesce(edsum.d, 0.0) / z.size AS m
        FROM clustered_pickups p CROSS JOIN sizes z LEFT JOIN edsum ON edsum.point_id = p.point_id AND edsum.tc = z.cluster),
eab AS (SELECT point_id, cluster, max(m) FILTER (WHERE tc = cluster) AS a, min(m) FILTER (WHERE tc <> cluster) AS b
        FROM emj GROUP BY point_id, cluster),
exact AS (SELECT avg(CASE WHEN b IS NULL THEN NULL WHEN a = 0 AND b = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END) AS e FROM eab)
SELECT CAST(per_t.t AS INTEGER) AS t, (SELECT count(*) FROM sample WHERE sample.t = per_t.t) AS n_sampled,
       approx_silhouette, sample_silhouette, exact.e AS exact_silhouette, abs(approx_silhouette - exact.e) AS abs_error
FROM per_t, exact
