"""Rating normalization and clustering evaluation as Spark DataFrame jobs.

Two workloads live here:

* ratings: subtract every user's mean rating from their reviews, score each
  product by its best normalized rating and report the best products;
* clustering: size and sample clusterings, score them with sampled and exact
  silhouette coefficients, and run Lloyd's k-means over a range of k to pick
  the number of clusters.

Every operator takes and returns DataFrames and runs its work on Spark.
"""

__version__ = "0.1.0"
