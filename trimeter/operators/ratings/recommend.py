"""Product recommendations that combine item-based collaborative filtering with each product's overall quality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    inline,
    isnull,
    least,
    lit,
    sequence,
    struct,
    transform,
    when,
    zeroifnull,
)

from trimeter.arguments import require_positive
from trimeter.functions.numbers import NOISE_TOLERANCE, round_for_ranking
from trimeter.operators.ratings.similarity import (
    find_similar_products_from_entries,
    taste_entries,
)
from trimeter.plans.partitions import partitions_for_row_count
from trimeter.plans.ranking import with_global_row_number, top_n_per_group
from trimeter.plans.scratch import materialize
from trimeter.plans.skew import skew_aware_join, join_summary
from trimeter.settings import ROWS_PER_SALT_BUCKET

# Prior weights added to the denominator of each average, shrinking estimates based on little data towards 0.
QUALITY_DAMPING = 25.0
AFFINITY_DAMPING = 0.25

POSITIONS_PER_ROW = 1024

# Denormalized onto candidate rows, so that ranking needs neither to materialize the candidates nor to join them again.
PRODUCT_COLUMNS = ("product_id", "quality")


def recommend_products(
    ratings: DataFrame, per_user: int = 10, neighbours: int = 10, min_common: int = 5
) -> DataFrame:
    """Return each user's ``per_user`` unrated products with the highest ``score``, or all of them if there are fewer.

    The score is the product's quality, its damped mean normalized rating, plus the user's ``affinity``: how far
    above their own mean they rated the products that list it as a neighbour, weighted by similarity. A user
    with no affinity for any product falls back to the best products overall.

    Affinity is never negative, so a user's recommendations come from the products with positive affinity and their
    top ``per_user`` unrated products by quality. Only those are scored, which keeps the cost linear in the ratings.
    """
    require_positive(per_user=per_user, neighbours=neighbours, min_common=min_common)
    entries = taste_entries(ratings)
    catalogue = _build_catalogue(
        entries, find_similar_products_from_entries(entries, neighbours, min_common)
    )
    max_products = ROWS_PER_SALT_BUCKET.of(ratings.sparkSession)
    is_hot = col("n_products") > max_products
    regular_candidates = _build_colocated_candidates(
        entries.filter(~is_hot), catalogue, per_user, neighbours, max_products
    )
    hot_candidates = _build_distributed_candidates(
        entries.filter(is_hot), catalogue, per_user
    )
    return _winners(regular_candidates, per_user).union(
        _winners(hot_candidates, per_user)
    )


def _build_catalogue(entries: DataFrame, similar_products: DataFrame) -> DataFrame:
    """Compute each product's ``quality``, its ``position`` when ranked by quality, and its ``neighbours``.

    A neighbour's ``reach`` is an upper bound on its affinity, as a fraction of a user's highest normalized rating.
    The bound assumes that the user gave that rating to every product that lists the neighbour.
    """
    n_raters = count("*")
    products = entries.groupBy("product_id").agg(
        n_raters.alias("n_raters"),
        round_for_ranking(F.sum("value") / (n_raters + QUALITY_DAMPING)).alias(
            "quality"
        ),
    )
    ranked = with_global_row_number(
        products, [desc("quality"), "product_id"]
    ).withColumnRenamed("rank", "position")
    edges = similar_products.selectExpr(
        "product_id AS source_id", "neighbour_id AS product_id", "similarity"
    )
    edges = materialize(edges, "links")
    affinity_bound = (
        F.sum("similarity") / (F.sum("similarity") + AFFINITY_DAMPING) + NOISE_TOLERANCE
    )
    inbound_stats = edges.groupBy("product_id").agg(
        count("*").alias("n_links"), affinity_bound.alias("reach")
    )
    neighbour_lists = (
        join_summary(
            edges,
            materialize(inbound_stats.join(ranked, "product_id"), "listed"),
            ["product_id"],
            "n_links",
        )
        .groupBy(col("source_id").alias("product_id"))
        .agg(
            collect_list(struct(*PRODUCT_COLUMNS, "similarity", "reach")).alias(
                "neighbours"
            )
        )
    )
    return materialize(ranked.join(neighbour_lists, "product_id", "left"), "catalogue")


def _build_colocated_candidates(
    entries: DataFrame,
    catalogue: DataFrame,
    per_user: int,
    n_neighbours: int,
    max_products: int,
) -> DataFrame:
    """Build candidates for users with at most ``max_products``, partitioned by user so that ranking needs no shuffle.

    Each neighbour list is shuffled as one row, and each user's top positions as a single ``depth``. Both are exploded
    after the shuffle.
    """
    rows_per_entry = (
        2
        + per_user / col("n_products")
        + when(col("value") > NOISE_TOLERANCE, n_neighbours).otherwise(0)
    )
    n_partitions = partitions_for_row_count(
        entries, entries.agg(F.sum(rows_per_entry)).first()[0] or 0
    )
    top_products = catalogue.filter(col("position") <= max_products + per_user)
    neighbour_candidates = _prune_neighbours(
        _select_liked_entries(entries, catalogue), top_products, per_user
    )
    partitioned = _union_candidates(
        neighbour_candidates, _compute_search_depths(entries, per_user), entries
    ).repartition(n_partitions, "user_id")
    exploded = (
        partitioned.withColumn("position", explode_outer(sequence(lit(1), "depth")))
        .join(
            broadcast(
                top_products.select(
                    "position", struct(*PRODUCT_COLUMNS).alias("leader")
                )
            ),
            "position",
            "left",
        )
        .withColumn("neighbour", explode_outer("neighbours"))
    )
    return exploded.select(
        "user_id",
        coalesce("product_id", "neighbour.product_id", "leader.product_id").alias(
            "product_id"
        ),
        coalesce("neighbour.quality", "leader.quality").alias("quality"),
        "neighbour.similarity",
        "value",
        "is_rated",
    ).filter("product_id IS NOT NULL")


def _build_distributed_candidates(
    entries: DataFrame, catalogue: DataFrame, per_user: int
) -> DataFrame:
    """Build candidates for users with any number of products, spreading each user's rows across partitions."""
    positions = _explode_top_positions(_compute_search_depths(entries, per_user))
    quality_candidates = skew_aware_join(
        positions, catalogue.select("position", *PRODUCT_COLUMNS), ["position"], "inner"
    )
    return _union_candidates(
        _select_liked_entries(entries, catalogue).select(
            "user_id", "value", inline("neighbours")
        ),
        quality_candidates,
        entries,
    )


def _union_candidates(
    neighbour_candidates: DataFrame, quality_candidates: DataFrame, entries: DataFrame
) -> DataFrame:
    rated = entries.select("user_id", "product_id", lit(True).alias("is_rated"))
    return neighbour_candidates.unionByName(
        quality_candidates, allowMissingColumns=True
    ).unionByName(rated, allowMissingColumns=True)


def _select_liked_entries(entries: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the entries rated above their user's mean, joined to their product's ``neighbours``."""
    liked = entries.filter(col("value") > NOISE_TOLERANCE).drop("value", "rater")
    neighbour_lists = catalogue.filter("neighbours IS NOT NULL").select(
        "product_id", "n_raters", "neighbours"
    )
    return join_summary(liked, neighbour_lists, ["product_id"], "n_raters").withColumn(
        "value", expr("rating - mean_rating")
    )


def _prune_neighbours(
    liked: DataFrame, top_products: DataFrame, per_user: int
) -> DataFrame:
    """Drop neighbours that must score below the user's ``floor``, which at least ``per_user`` unrated products reach."""

    def can_reach_floor(neighbour: Column) -> Column:
        upper_bound = neighbour["quality"] + neighbour["reach"] * (
            col("best_rating") - col("mean_rating")
        )
        return isnull("floor") | (upper_bound >= col("floor"))

    thresholds = top_products.select(
        (col("position") - per_user).alias("n_products"), col("quality").alias("floor")
    )
    filtered_neighbours = transform(
        F.filter("neighbours", can_reach_floor),
        lambda neighbour: neighbour.dropFields("reach"),
    )
    return liked.join(broadcast(thresholds), "n_products", "left").select(
        "user_id", "value", filtered_neighbours.alias("neighbours")
    )


def _compute_search_depths(entries: DataFrame, per_user: int) -> DataFrame:
    """Compute each user's ``depth``: how many top positions are needed to guarantee ``per_user`` unrated products."""
    return entries.groupBy("user_id").agg((count("*") + per_user).alias("depth"))


def _explode_top_positions(depths: DataFrame) -> DataFrame:
    chunk_starts = explode(sequence(lit(1), col("depth"), lit(POSITIONS_PER_ROW)))
    chunks = depths.withColumn("start", chunk_starts).repartition("user_id", "start")
    chunk_end = least("depth", col("start") + POSITIONS_PER_ROW - 1)
    return chunks.select(
        "user_id", explode(sequence("start", chunk_end)).alias("position")
    )


def _winners(candidates: DataFrame, per_user: int) -> DataFrame:
    """Aggregate the rated, neighbour and top-quality candidate rows, and return each user's top unrated products."""
    affinity = F.sum(col("similarity") * col("value")) / (
        F.sum("similarity") + AFFINITY_DAMPING
    )
    scored = (
        candidates.groupBy("user_id", "product_id")
        .agg(
            zeroifnull(affinity).alias("affinity"),
            *(F.max(name).alias(name) for name in ("quality", "is_rated"))
        )
        .filter(col("is_rated").isNull())
        .withColumn("score", col("quality") + col("affinity"))
    )
    ranked = top_n_per_group(
        scored, ["user_id"], [desc("score"), desc("quality"), "product_id"], per_user
    )
    return ranked.select("user_id", "rank", "product_id", "score", "affinity")
