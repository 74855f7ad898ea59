-- Sampled silhouette and cost for k = 2 to 6; the best k is marked.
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
sizes AS (SELECT k, cluster, count(*) AS size, 1000 // k AS t FROM assigned GROUP BY k, cluster),
sample AS (SELECT k, cluster, features FROM assigned JOIN sizes USING (k, cluster)
    WHERE ('0x' || substr(md5('42:' || point_id), 1, 8))::BIGINT / 4294967296.0 < least(t / size, 1.0)),
sums AS (SELECT k, p.point_id, q.cluster AS other, sum((p.features[1] - q.features[1]) ** 2 + (p.features[2] - q.features[2]) ** 2) AS d
    FROM assigned p JOIN sample q USING (k) GROUP BY k, p.point_id, q.cluster),
means AS (SELECT p.k, p.point_id, p.cluster = z.cluster AS own, coalesce(s.d, 0.0) / least(size, t) AS m
    FROM assigned p JOIN sizes z ON z.k = p.k LEFT JOIN sums s ON s.k = p.k AND s.point_id = p.point_id AND s.other = z.cluster),
ab AS (SELECT k, point_id, max(m) FILTER (own) AS a, min(m) FILTER (NOT own) AS b FROM means GROUP BY k, point_id),
scores AS (SELECT k, CAST(1000 // k AS INTEGER) AS t, count(*) AS n_points,
    avg(CASE WHEN a = 0 AND b = 0 THEN 0.0 WHEN b IS NOT NULL THEN (b - a) / greatest(a, b) END) AS silhouette FROM ab GROUP BY k),
costs AS (SELECT k, sum(d) AS cost, CAST(count(DISTINCT cluster) AS INTEGER) AS n_clusters FROM assigned GROUP BY k)
SELECT k, t, silhouette, cost, n_clusters,
       silhouette IS NOT NULL AND row_number() OVER (ORDER BY silhouette DESC NULLS LAST, k) = 1 AS best
FROM scores JOIN costs USING (k)
