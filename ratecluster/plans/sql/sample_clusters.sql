-- The stratified Poisson sample for t = 20, seed 42.
WITH sizes AS (SELECT cluster, count(*) AS size FROM clustered_pickups GROUP BY cluster),
sample AS (SELECT c.point_id, c.features, c.cluster FROM clustered_pickups c JOIN sizes s USING (cluster)
            WHERE ('0x' || substr(md5('42:' || c.point_id), 1, 8))::BIGINT / 4294967296.0 < least(20 / s.size, 1.0))
SELECT point_id, features, cluster FROM sample
