-- Every year's 10 best products by the reviews known at its end, and how the next year's reviews rated them.
WITH dated AS (
    SELECT *, CAST(year(make_timestamp(ts * 1000000)) AS INTEGER) AS year FROM product_reviews
    WHERE product_id IS NOT NULL AND user_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) AND ts >= 0 AND ts < 253402300800
),
years AS (SELECT DISTINCT year AS as_of FROM dated),
means AS (SELECT as_of, user_id, sum(rating) / count(*) AS mean FROM years JOIN dated ON year <= as_of GROUP BY ALL),
norm AS (SELECT as_of, year, product_id, rating - mean AS norm_rating FROM dated JOIN means USING (user_id) WHERE year <= as_of),
scores AS (SELECT as_of, product_id, max(norm_rating) AS max_norm_rating FROM norm GROUP BY ALL),
top AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY as_of ORDER BY max_norm_rating DESC, product_id) AS INTEGER) AS position
    FROM scores QUALIFY position <= 10
)
SELECT t.as_of AS year, position, t.product_id, max_norm_rating, count(n.norm_rating) AS n_next, avg(n.norm_rating) AS next_norm_rating
FROM top t LEFT JOIN norm n ON n.product_id = t.product_id AND n.year = t.as_of + 1 AND n.as_of = n.year
GROUP BY ALL
