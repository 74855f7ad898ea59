-- Per UTC year of ts, the 10 products with the largest normalized rating that year.
WITH valid AS (SELECT * FROM product_reviews WHERE product_id IS NOT NULL AND user_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)), stats AS (SELECT user_id, sum(rating) AS rating_sum, count(*) AS n_ratings FROM valid GROUP BY user_id), norm AS (SELECT v.*, v.rating - s.rating_sum / s.n_ratings AS norm_rating FROM valid v JOIN stats s USING (user_id)),
yearly AS (SELECT CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year, product_id,
                  max(norm_rating) AS max_norm_rating
           FROM norm WHERE ts IS NOT NULL AND ts >= 0 AND ts < 253402300800
           GROUP BY 1, 2),
ranked AS (SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY max_norm_rating DESC, product_id) AS INTEGER) AS position,
                  product_id, max_norm_rating FROM yearly)
SELECT year, position, product_id, max_norm_rating FROM ranked WHERE position <= 10
