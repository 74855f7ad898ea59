-- k-means cost for k = 2 to 6 after ten rounds from the stored seeds, and its drop from the previous k.
WITH RECURSIVE pts AS (SELECT point_id, features FROM pickup_points
    WHERE features IS NOT NULL AND len(features) = 2 AND isfinite(features[1]) AND isfinite(features[2])),
-- Every round puts each point to its nearest center and moves centers to the mean of their points.
rounds AS (
    SELECT 0 AS round, k, cluster, center FROM (SELECT DISTINCT k, cluster, center FROM center_seeds WHERE k BETWEEN 2 AND 6)
    UNION ALL
    SELECT any_value(round) + 1, k, cluster,
           CASE WHEN bool_or(own) THEN [avg(features[1]) FILTER (own), avg(features[2]) FILTER (own)] ELSE any_value(center) END
    FROM (SELECT *, row_number() OVER (PARTITION BY k, point_id ORDER BY (features[1] - center[1]) ** 2 + (features[2] - center[2]) ** 2, cluster) = 1 AS own
          FROM rounds, pts WHERE round < 10)
    GROUP BY k, cluster),
assigned AS (SELECT k, point_id, features, cluster, (features[1] - center[1]) ** 2 + (features[2] - center[2]) ** 2 AS d
    FROM rounds, pts WHERE round = 10
    QUALIFY row_number() OVER (PARTITION BY k, point_id ORDER BY d, cluster) = 1),
costs AS (SELECT k, sum(d) AS cost, count(*) AS n_points FROM assigned GROUP BY k)
SELECT k, cost, n_points, 1 - cost / lag(cost) OVER (ORDER BY k) AS "drop" FROM costs
