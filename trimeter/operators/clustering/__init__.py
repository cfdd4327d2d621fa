"""Operators for evaluating, profiling and refining a clustering.

Every operator takes a DataFrame with a unique ``point_id``, a ``features`` array and a ``cluster_id``. Rows with a
null vector or label are ignored, and duplicate vectors are treated as separate points. Operators with a ``by``
parameter treat each group of those columns as an independent clustering.

The distance metric is squared Euclidean, and a point is included when averaging over its own cluster. The
silhouette therefore differs from that of Spark ML's ``ClusteringEvaluator``, which excludes the point.
"""
