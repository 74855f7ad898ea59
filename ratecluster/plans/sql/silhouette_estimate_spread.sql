-- Pairwise sampled score (t = 20) over seeds 1 to 10: mean, spread and range.
WITH sizes AS (SELECT cluster, count(*) AS size FROM clustered_pickups GROUP BY cluster),
seeds AS (SELECT unnest(range(1, 11)) AS seed),
sample AS (SELECT seeds.seed, c.point_id, c.features, c.cluster FROM clustered_pickups c JOIN sizes s USING (cluster) CROSS JOIN seeds
           WHERE ('0x' || substr(md5(seeds.seed || ':' || c.point_id), 1, 8))::BIGINT / 4294967296.0 < least(20 / s.size, 1.0)),
dsum AS (SELECT q.seed, p.point_id, q.cluster AS tc, sum(((p.features[1] - q.features[1]) * (p.features[1] - q.features[1]) + (p.features[2] - q.features[2]) * (p.features[2] - q.features[2]))) AS d FROM clustered_pickups p, sample q GROUP BY 1, 2, 3),
mj AS (SELECT seeds.seed, p.point_id, p.cluster, z.cluster AS tc, coalesce(dsum.d, 0.0) / least(z.size, 20) AS m
       FROM clustered_pickups p CROSS JOIN sizes z CROSS JOIN seeds
       LEFT JOIN dsum ON dsum.seed = seeds.seed AND dsum.point_id = p.point_id AND dsum.tc = z.cluster),
ab AS (SELECT seed, point_id, cluster, max(m) FILTER (WHERE tc = cluster) AS a,
              min(m) FILTER (WHERE tc <> cluster) AS b FROM mj GROUP BY seed, point_id, cluster),
per_seed AS (SELECT seed, avg(CASE WHEN b IS NULL THEN NULL WHEN a = 0 AND b = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END) AS s
             FROM ab GROUP BY seed),
drawn AS (SELECT seed, count(*) AS n FROM sample GROUP BY seed)
SELECT CAST(10 AS INTEGER) AS n_seeds, avg(s) AS mean_silhouette, stddev_pop(s) AS sd_silhouette,
       min(s) AS min_silhouette, max(s) AS max_silhouette,
       (SELECT sum(coalesce(n, 0)) FROM seeds LEFT JOIN drawn USING (seed)) / 10.0 AS mean_sampled
FROM per_seed
