-- Mean squared distance between the points of every ordered pair of clusters, pairwise.
SELECT p.cluster AS cluster_a, q.cluster AS cluster_b,
       avg((p.features[1] - q.features[1]) * (p.features[1] - q.features[1])
           + (p.features[2] - q.features[2]) * (p.features[2] - q.features[2])) AS mean_sq_distance,
       count(*) AS n_pairs
FROM clustered_pickups p, clustered_pickups q
GROUP BY p.cluster, q.cluster
