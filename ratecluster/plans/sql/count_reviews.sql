-- All rows and valid rows of the review table.
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE product_id IS NOT NULL AND user_id IS NOT NULL
                        AND rating IS NOT NULL AND NOT isnan(rating)) AS n_valid
FROM product_reviews
