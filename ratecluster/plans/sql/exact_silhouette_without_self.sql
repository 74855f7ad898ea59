-- Textbook exact silhouette: own-cluster mean over the other points, singletons 0.
WITH sizes AS (SELECT cluster, count(*) AS size FROM clustered_pickups GROUP BY cluster),
dsum AS (SELECT p.point_id, q.cluster AS tc, sum(((p.features[1] - q.features[1]) * (p.features[1] - q.features[1]) + (p.features[2] - q.features[2]) * (p.features[2] - q.features[2]))) AS d
          FROM clustered_pickups p, clustered_pickups q GROUP BY 1, 2),
mj AS (SELECT p.point_id, p.cluster, z.cluster AS tc, z.size AS tsize, coalesce(dsum.d, 0.0) AS d,
              coalesce(dsum.d, 0.0) / z.size AS m
        FROM clustered_pickups p CROSS JOIN sizes z
        LEFT JOIN dsum ON dsum.point_id = p.point_id AND dsum.tc = z.cluster),
ab AS (SELECT point_id, cluster,
              max(CASE WHEN tsize > 1 THEN d / (tsize - 1) ELSE 0.0 END) FILTER (WHERE tc = cluster) AS a,
              max(tsize) FILTER (WHERE tc = cluster) AS own_size,
              min(m) FILTER (WHERE tc <> cluster) AS b FROM mj GROUP BY point_id, cluster),
sv AS (SELECT *, CASE WHEN b IS NULL THEN NULL WHEN own_size = 1 THEN 0.0 WHEN a = 0 AND b = 0 THEN 0.0
                      ELSE (b - a) / greatest(a, b) END AS s FROM ab)
SELECT avg(s) AS silhouette, count(*) AS n_points FROM sv
