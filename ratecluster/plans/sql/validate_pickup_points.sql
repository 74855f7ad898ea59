-- Rows the clustering jobs must leave out, and shared coordinates among valid rows.
WITH f AS (SELECT features,
         features IS NOT NULL AND len(features) = 2 AND coalesce(isfinite(features[1]) AND isfinite(features[2]), false) AS valid
       FROM pickup_points),
shared AS (SELECT sum(n - 1) AS n FROM (SELECT count(*) AS n FROM f WHERE valid GROUP BY features[1], features[2])),
t AS (SELECT
  count(*) FILTER (WHERE features IS NULL) AS null_features,
  count(*) FILTER (WHERE features IS NOT NULL AND len(features) <> 2) AS wrong_length,
  count(*) FILTER (WHERE features IS NOT NULL AND len(features) = 2 AND NOT valid) AS non_finite,
  count(*) FILTER (WHERE features IS NOT NULL AND len(features) = 2 AND features[1] = 0 AND features[2] = 0) AS at_origin,
  count(*) FILTER (WHERE valid) AS valid FROM f)
SELECT "check", CAST(coalesce(n_rows, 0) AS BIGINT) AS n_rows FROM (
  SELECT 'null_features' AS "check", null_features AS n_rows FROM t UNION ALL SELECT 'wrong_length', wrong_length FROM t
  UNION ALL SELECT 'non_finite', non_finite FROM t UNION ALL SELECT 'at_origin', at_origin FROM t
  UNION ALL SELECT 'valid', valid FROM t UNION ALL SELECT 'shared_coordinates', (SELECT n FROM shared) FROM t)
