-- Pairwise sums of squared distances from every point to each cluster's sample (t = 20, seed 42).
WITH sizes AS (SELECT cluster, count(*) AS size FROM clustered_pickups GROUP BY cluster),
sample AS (SELECT c.point_id, c.features, c.cluster FROM clustered_pickups c JOIN sizes s USING (cluster)
            WHERE ('0x' || substr(md5('42:' || c.point_id), 1, 8))::BIGINT / 4294967296.0 < least(20 / s.size, 1.0)),
dsum AS (SELECT p.point_id, q.cluster AS tc, sum(((p.features[1] - q.features[1]) * (p.features[1] - q.features[1]) + (p.features[2] - q.features[2]) * (p.features[2] - q.features[2]))) AS d
          FROM clustered_pickups p, sample q GROUP BY 1, 2),
counts AS (SELECT cluster, count(*) AS n FROM sample GROUP BY cluster)
SELECT p.point_id, p.cluster, z.cluster AS target_cluster, coalesce(dsum.d, 0.0) AS dist_sum,
       coalesce(counts.n, 0) AS n_sampled
FROM clustered_pickups p CROSS JOIN sizes z
LEFT JOIN dsum ON dsum.point_id = p.point_id AND dsum.tc = z.cluster
LEFT JOIN counts ON counts.cluster = z.cluster
