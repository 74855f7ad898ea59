-- Errors of four predictors on the tenth of all pairs of user and product that their means leave out.
WITH valid AS (
    SELECT *, CAST('0x' || left(md5('42:' || user_id || ':' || product_id), 8) AS BIGINT) / 4294967296.0 < 0.1 AS held_out
    FROM product_reviews WHERE product_id IS NOT NULL AND user_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
),
known AS (SELECT * FROM valid WHERE NOT held_out),
overall AS (SELECT avg(rating) AS mean FROM known),
users AS (SELECT user_id, avg(rating) AS mean FROM known GROUP BY ALL),
products AS (SELECT product_id, avg(rating) AS mean, avg(rating - u.mean) AS norm FROM known JOIN users u USING (user_id) GROUP BY ALL),
sought AS (
    SELECT rating, o.mean AS all_mean, coalesce(u.mean, o.mean) AS user_mean, coalesce(p.mean, o.mean) AS product_mean, coalesce(p.norm, 0) AS norm
    FROM valid CROSS JOIN overall o LEFT JOIN users u USING (user_id) LEFT JOIN products p USING (product_id) WHERE held_out
),
errors AS (
    SELECT 'global' AS predictor, rating - all_mean AS error FROM sought
    UNION ALL SELECT 'user', rating - user_mean FROM sought
    UNION ALL SELECT 'product', rating - product_mean FROM sought
    UNION ALL SELECT 'user_product', rating - user_mean - norm FROM sought
)
SELECT predictor, count(*) AS n_reviews, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae FROM errors GROUP BY predictor
