-- Per cluster: size, centroid (exact for equal coordinates), SSE and largest squared distance.
WITH cent AS (SELECT cluster, count(*) AS size,
       CASE WHEN min(features[1]) = max(features[1]) THEN min(features[1]) ELSE avg(features[1]) END AS c1,
       CASE WHEN min(features[2]) = max(features[2]) THEN min(features[2]) ELSE avg(features[2]) END AS c2
     FROM clustered_pickups GROUP BY cluster),
dist AS (SELECT p.cluster, (p.features[1] - c.c1) * (p.features[1] - c.c1) + (p.features[2] - c.c2) * (p.features[2] - c.c2) AS d
         FROM clustered_pickups p JOIN cent c USING (cluster))
SELECT c.cluster, c.size, [c.c1, c.c2] AS centroid, sum(d) AS sse, max(d) AS max_sq_dist
FROM cent c JOIN dist USING (cluster) GROUP BY c.cluster, c.size, c.c1, c.c2
