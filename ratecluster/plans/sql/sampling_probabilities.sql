-- Per-cluster inclusion probability for t = 20.
WITH sizes AS (SELECT cluster, count(*) AS size FROM clustered_pickups GROUP BY cluster)
SELECT cluster, size, least(20 / size, 1.0) AS prob FROM sizes
