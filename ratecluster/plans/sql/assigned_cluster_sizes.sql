-- Size, share and cost per cluster after ten Lloyd rounds from the stored seeds for k = 5.
WITH pts AS (SELECT point_id, features FROM pickup_points
        WHERE features IS NOT NULL AND len(features) = 2 AND isfinite(features[1]) AND isfinite(features[2])),
c0 AS (SELECT DISTINCT cluster, center FROM center_seeds WHERE k = 5),
a1 AS (SELECT point_id, features, cluster, d FROM (
          SELECT p.point_id, p.features, c.cluster, (p.features[1] - c.center[1]) * (p.features[1] - c.center[1]) + (p.features[2] - c.center[2]) * (p.features[2] - c.center[2]) AS d,
                 row_number() OVER (PARTITION BY p.point_id ORDER BY (p.features[1] - c.center[1]) * (p.features[1] - c.center[1]) + (p.features[2] - c.center[2]) * (p.features[2] - c.center[2]), c.cluster) AS rn
          FROM pts p, c0 c) WHERE rn = 1),
c1 AS (SELECT c.cluster, coalesce(n.center, c.center) AS center FROM c0 c
        LEFT JOIN (SELECT cluster, [avg(features[1]), avg(features[2])] AS center FROM a1 GROUP BY cluster) n
        USING (cluster)),
a2 AS (SELECT point_id, features, cluster, d FROM (
          SELECT p.point_id, p.features, c.cluster, (p.features[1] - c.center[1]) * (p.features[1] - c.center[1]) + (p.features[2] - c.center[2]) * (p.features[2] - c.center[2]) AS d,
                 row_number() OVER (PARTITION BY p.point_id ORDER BY (p.features[1] - c.center[1]) * (p.features[1] - c.center[1]) + (p.features[2] - c.center[2]) * (p.features[2] - c.center[2]), c.cluster) AS rn
          FROM pts p, c1 c) WHERE rn = 1),
c2 AS (SELECT c.cluster, coalesce(n.center, c.center) AS center FROM c1 c
        LEFT JOIN (SELECT cluster, [avg(features[1]), avg(features[2])] AS center FROM a2 GROUP BY cluster) n
        USING (cluster)),
a3 AS (SELECT point_id, features, cluster, d FROM (
          SELECT p.point_id, p.features, c.cluster, (p.features[1] - c.center[1]) * (p.features[1] - c.center[1]) + (p.features[2] - c.center[2]) * (p.features[2] - c.center[2]) AS d,
                 row_number() OVER (PARTITION BY p.point_id ORDER BY (p.features[1] - c.center[1]) * (p.features[1] - c.center[1]) + (p.features[2] - c.center[2]) * (p.features[2] - c.center[2]), c.cluster) AS rn
          FROM pts p, c2 c) WHERE rn = 1),
c3 AS (SELECT c.cluster, coalesce(n.center, c.center) AS center FROM c2 c
        LEFT JOIN (SELECT cluster, [avg(features[1]), avg(features[2])] AS center FROM a3 GROUP BY cluster) n
        USING (cluster)),
a4 AS (SELECT point_id, features, cluster, d FROM (
          SELECT p.point_id, p.features, c.cluster, (p.features[1] - c.center[1]) * (p.features[1] - c.center[1]) + (p.features[2] - c.center[2]) * (p.features[2] - c.center[2]) AS d,
                 row_number() OVER (PARTITION BY p.point_id ORDER BY (p.features[1] - c.center[1]) * (p.features[1] - c.center[1]) + (p.features[2] - c.center[2]) * (p.features[2] - c.center[2]), c.cluster) AS rn
          FROM pts p, c3 c) WHERE rn = 1),
c4 AS (SELECT c.cluster, coalesce(n.center, c.center) AS center FROM c3 c
        LEFT JOIN (SELECT cluster, [avg(features[1]), avg(features[2])] AS center FROM a4 GROUP BY cluster) n
        USING (cluster)),
a5 AS (SELECT point_id, features, cluster, d FROM (
          SELECT p.point_id, p.features, c.cluster, (p.features[1] - c.center[1]) * (p.features[1] - c.center[1]) + (p.features[2] - c.center[2]) * (p.features[2] - c.center[2]) AS d,
                 row_number() OVER (PARTITION BY p.point_id ORDER BY (p.features[1] - c.center[1]) * (p.features[1] - c.center[1]) + (p.features[2] - c.center[2]) * (p.features[2] - c.center[2]), c.cluster) AS rn
          FROM pts p, c4 c) WHERE rn = 1),
c5 AS (SELECT c.cluster, coalesce(n.center, c.center) AS center FROM c4 c
        LEFT JOIN (SELECT cluster, [avg(features[1]), avg(features[2])] AS center FROM a5 GROUP BY cluster) n
        USING (cluster)),
a6 AS (SELECT point_id, features, cluster, d FROM (
          SELECT p.point_id, p.features, c.cluster, (p.features[1] - c.center[1]) * (p.features[1] - c.center[1]) + (p.features[2] - c.center[2]) * (p.features[2] - c.center[2]) AS d,
                 row_number() OVER (PARTITION BY p.point_id ORDER BY (p.features[1] - c.center[1]) * (p.features[1] - c.center[1]) + (p.features[2] - c.center[2]) * (p.features[2] - c.center[2]), c.cluster) AS rn
          FROM pts p, c5 c) WHERE rn = 1),
c6 AS (SELECT c.cluster, coalesce(n.center, c.center) AS center FROM c5 c
        LEFT JOIN (SELECT cluster, [avg(features[1]), avg(features[2])] AS center FROM a6 GROUP BY cluster) n
        USING (cluster)),
a7 AS (SELECT point_id, features, cluster, d FROM (
          SELECT p.point_id, p.features, c.cluster, (p.features[1] - c.center[1]) * (p.features[1] - c.center[1]) + (p.features[2] - c.center[2]) * (p.features[2] - c.center[2]) AS d,
                 row_number() OVER (PARTITION BY p.point_id ORDER BY (p.features[1] - c.center[1]) * (p.features[1] - c.center[1]) + (p.features[2] - c.center[2]) * (p.features[2] - c.center[2]), c.cluster) AS rn
          FROM pts p, c6 c) WHERE rn = 1),
c7 AS (SELECT c.cluster, coalesce(n.center, c.center) AS center FROM c6 c
        LEFT JOIN (SELECT cluster, [avg(features[1]), avg(features[2])] AS center FROM a7 GROUP BY cluster) n
        USING (cluster)),
a8 AS (SELECT point_id, features, cluster, d FROM (
          SELECT p.point_id, p.features, c.cluster, (p.features[1] - c.center[1]) * (p.features[1] - c.center[1]) + (p.features[2] - c.center[2]) * (p.features[2] - c.center[2]) AS d,
                 row_number() OVER (PARTITION BY p.point_id ORDER BY (p.features[1] - c.center[1]) * (p.features[1] - c.center[1]) + (p.features[2] - c.center[2]) * (p.features[2] - c.center[2]), c.cluster) AS rn
          FROM pts p, c7 c) WHERE rn = 1),
c8 AS (SELECT c.cluster, coalesce(n.center, c.center) AS center FROM c7 c
        LEFT JOIN (SELECT cluster, [avg(features[1]), avg(features[2])] AS center FROM a8 GROUP BY cluster) n
        USING (cluster)),
a9 AS (SELECT point_id, features, cluster, d FROM (
          SELECT p.point_id, p.features, c.cluster, (p.features[1] - c.center[1]) * (p.features[1] - c.center[1]) + (p.features[2] - c.center[2]) * (p.features[2] - c.center[2]) AS d,
                 row_number() OVER (PARTITION BY p.point_id ORDER BY (p.features[1] - c.center[1]) * (p.features[1] - c.center[1]) + (p.features[2] - c.center[2]) * (p.features[2] - c.center[2]), c.cluster) AS rn
          FROM pts p, c8 c) WHERE rn = 1),
c9 AS (SELECT c.cluster, coalesce(n.center, c.center) AS center FROM c8 c
        LEFT JOIN (SELECT cluster, [avg(features[1]), avg(features[2])] AS center FROM a9 GROUP BY cluster) n
        USING (cluster)),
a10 AS (SELECT point_id, features, cluster, d FROM (
          SELECT p.point_id, p.features, c.cluster, (p.features[1] - c.center[1]) * (p.features[1] - c.center[1]) + (p.features[2] - c.center[2]) * (p.features[2] - c.center[2]) AS d,
                 row_number() OVER (PARTITION BY p.point_id ORDER BY (p.features[1] - c.center[1]) * (p.features[1] - c.center[1]) + (p.features[2] - c.center[2]) * (p.features[2] - c.center[2]), c.cluster) AS rn
          FROM pts p, c9 c) WHERE rn = 1),
c10 AS (SELECT c.cluster, coalesce(n.center, c.center) AS center FROM c9 c
        LEFT JOIN (SELECT cluster, [avg(features[1]), avg(features[2])] AS center FROM a10 GROUP BY cluster) n
        USING (cluster)),
af AS (SELECT point_id, features, cluster, d FROM (
          SELECT p.point_id, p.features, c.cluster, (p.features[1] - c.center[1]) * (p.features[1] - c.center[1]) + (p.features[2] - c.center[2]) * (p.features[2] - c.center[2]) AS d,
                 row_number() OVER (PARTITION BY p.point_id ORDER BY (p.features[1] - c.center[1]) * (p.features[1] - c.center[1]) + (p.features[2] - c.center[2]) * (p.features[2] - c.center[2]), c.cluster) AS rn
          FROM pts p, c10 c) WHERE rn = 1)
SELECT c.cluster, coalesce(s.size, 0) AS size, coalesce(s.size, 0) / (SELECT count(*) FROM pts) AS share,
       coalesce(s.cost, 0.0) AS cost
FROM c10 c LEFT JOIN (SELECT cluster, count(*) AS size, sum(d) AS cost FROM af GROUP BY cluster) s USING (cluster)
