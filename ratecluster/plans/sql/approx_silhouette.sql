-- Mean pairwise sample-based silhouette over all points (t = 20, seed 42).
WITH sizes AS (SELECT cluster, count(*) AS size FROM clustered_pickups GROUP BY cluster),
sample AS (SELECT c.point_id, c.features, c.cluster FROM clustered_pickups c JOIN sizes s USING (cluster)
            WHERE ('0x' || substr(md5('42:' || c.point_id), 1, 8))::BIGINT / 4294967296.0 < least(20 / s.size, 1.0)),
dsum AS (SELECT p.point_id, q.cluster AS tc, sum(((p.features[1] - q.features[1]) * (p.features[1] - q.features[1]) + (p.features[2] - q.features[2]) * (p.features[2] - q.features[2]))) AS d
          FROM clustered_pickups p, sample q GROUP BY 1, 2),
mj AS (SELECT p.point_id, p.cluster, z.cluster AS tc, z.size AS tsize, coalesce(dsum.d, 0.0) AS d,
              coalesce(dsum.d, 0.0) / least(z.size, 20) AS m
        FROM clustered_pickups p CROSS JOIN sizes z
        LEFT JOIN dsum ON dsum.point_id = p.point_id AND dsum.tc = z.cluster),
ab AS (SELECT point_id, cluster, max(m) FILTER (WHERE tc = cluster) AS a,
              min(m) FILTER (WHERE tc <> cluster) AS b FROM mj GROUP BY point_id, cluster),
sv AS (SELECT *, CASE WHEN b IS NULL THEN NULL WHEN a = 0 AND b = 0 THEN 0.0
                      ELSE (b - a) / greatest(a, b) END AS s FROM ab)
SELECT avg(s) AS silhouette, count(*) AS n_points FROM sv
