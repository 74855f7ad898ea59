-- Points per cluster id present.
SELECT cluster, count(*) AS size FROM clustered_pickups GROUP BY cluster
