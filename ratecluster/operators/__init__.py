"""DataFrame-to-DataFrame operators: ratings, sketches, sampling, silhouettes,
k-means and data-quality reports."""
