-- Per product and month with reviews, the best normalized rating up to its end.
WITH valid AS (SELECT * FROM product_reviews WHERE product_id IS NOT NULL AND user_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)), stats AS (SELECT user_id, sum(rating) AS rating_sum, count(*) AS n_ratings FROM valid GROUP BY user_id), norm AS (SELECT v.*, v.rating - s.rating_sum / s.n_ratings AS norm_rating FROM valid v JOIN stats s USING (user_id)), dated AS (SELECT product_id, norm_rating, CAST(date_trunc('month', make_timestamp(ts * 1000000)) AS DATE) AS month
          FROM norm WHERE ts BETWEEN 0 AND 253402300799),
months AS (SELECT DISTINCT product_id, month FROM dated)
SELECT m.product_id, m.month, max(d.norm_rating) AS best_norm_rating
FROM months m JOIN dated d ON d.product_id = m.product_id AND d.month <= m.month GROUP BY ALL
