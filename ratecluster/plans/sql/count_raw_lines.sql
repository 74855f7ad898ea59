-- Every review line, headers and empty lines included.
SELECT count(*) AS n_lines FROM review_lines
