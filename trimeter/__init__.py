"""Spark metrics for clustering quality, product ratings and corpus statistics.

The readers and core operators are re-exported here; see ``trimeter.operators`` for the rest.
"""

from trimeter.functions.vectors import squared_distance
from trimeter.operators.clustering.points import usable_points
from trimeter.operators.clustering.sampling import (
    cluster_sizes,
    sample_sizes,
    stratified_sample,
)
from trimeter.operators.clustering.silhouette import (
    approx_silhouette,
    approx_silhouette_points,
    cluster_distance_sums,
    cluster_mean_distances,
    cohesion_separation,
    exact_silhouette,
    exact_silhouette_points,
    silhouette_report,
)
from trimeter.operators.ratings.normalize import (
    max_normalized_rating,
    normalize_ratings,
    user_mean_rating,
)
from trimeter.operators.ratings.ranking import top_products, top_products_report
from trimeter.operators.text.counts import (
    term_frequencies,
    tokenize,
    word_count,
    word_count_by_partition,
    word_count_random_groups,
    word_count_salted,
)
from trimeter.operators.text.statistics import (
    average_word_length,
    corpus_summary,
    distinct_word_count,
    document_count,
)
from trimeter.plans.partitions import spread
from trimeter.sinks.tables import read_table, save_table
from trimeter.sources.documents import read_documents
from trimeter.sources.points import read_clustering
from trimeter.sources.ratings import read_ratings

__version__ = "0.1.0"

__all__ = [
    "approx_silhouette",
    "approx_silhouette_points",
    "average_word_length",
    "cluster_distance_sums",
    "cluster_mean_distances",
    "cluster_sizes",
    "cohesion_separation",
    "corpus_summary",
    "distinct_word_count",
    "document_count",
    "exact_silhouette",
    "exact_silhouette_points",
    "max_normalized_rating",
    "normalize_ratings",
    "read_clustering",
    "read_documents",
    "read_ratings",
    "read_table",
    "sample_sizes",
    "save_table",
    "silhouette_report",
    "spread",
    "squared_distance",
    "stratified_sample",
    "term_frequencies",
    "tokenize",
    "top_products",
    "top_products_report",
    "usable_points",
    "user_mean_rating",
    "word_count",
    "word_count_by_partition",
    "word_count_random_groups",
    "word_count_salted",
]
