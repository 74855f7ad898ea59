-- Every valid point with its nearest stored seed center for k = 5.
WITH pts AS (SELECT point_id, features FROM pickup_points
        WHERE features IS NOT NULL AND len(features) = 2 AND isfinite(features[1]) AND isfinite(features[2])),
c0 AS (SELECT DISTINCT cluster, center FROM center_seeds WHERE k = 5),
a1 AS (SELECT point_id, features, cluster, d FROM (
          SELECT p.point_id, p.features, c.cluster, (p.features[1] - c.center[1]) * (p.features[1] - c.center[1]) + (p.features[2] - c.center[2]) * (p.features[2] - c.center[2]) AS d,
                 row_number() OVER (PARTITION BY p.point_id ORDER BY (p.features[1] - c.center[1]) * (p.features[1] - c.center[1]) + (p.features[2] - c.center[2]) * (p.features[2] - c.center[2]), c.cluster) AS rn
          FROM pts p, c0 c) WHERE rn = 1)
SELECT point_id, features, cluster, d AS sq_distance FROM a1
