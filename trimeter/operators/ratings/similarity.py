"""Exact cosine similarity between products, represented as vectors of normalized ratings.

The dot products are a sparse matrix product, whose cost is the sum of each user's squared product count.
These optimizations keep it affordable without dropping any users:

* Neighbours need ``min_common`` shared raters, so ``min_common - 1`` raters of a product can never form a pair on their
  own (prefix filtering). Each product therefore excludes that many of its heaviest raters (``spared``) from candidate
  generation, and their terms are looked up for the candidate pairs that its other raters generate.
* Each pair is aggregated under its less popular product, so a best-seller's key receives almost no work.
* Ratings are shuffled as short arrays, and pairs are aggregated and filtered in the task that explodes them. Only pairs
  with enough raters are ever shuffled.
* Those arrays dominate the shuffle volume, so each element packs a product and its rating into one integer. The rating
  is dictionary-encoded as an index into the array's distinct ratings, which is lossless.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_max,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    get,
    isnotnull,
    lit,
    log2,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    xxhash64,
    zeroifnull,
    zip_with,
)

from trimeter.arguments import require_positive
from trimeter.functions.binding import evaluate_once
from trimeter.functions.numbers import NOISE_TOLERANCE, round_for_ranking
from trimeter.operators.ratings.normalize import filter_valid_ratings
from trimeter.plans.partitions import (
    MAX_TASKS_PER_SHUFFLE_PARTITION,
    fixed_partitions_for,
)
from trimeter.plans.ranking import with_global_row_number, top_n_per_group, top_n
from trimeter.plans.scratch import materialize
from trimeter.plans.skew import (
    SALT_COLUMN,
    replicate_for_salts,
    split_by_key_skew,
    join_summary,
)
from trimeter.settings import ROWS_PER_SALT_BUCKET, SHUFFLE_PARTITIONS

# A product code packs three fields into one sortable integer: popularity class, serial number and excluded rater count.
# Serial numbers are consecutive and increase with popularity, which keeps them small.
SPARED_BITS = 4
SERIAL_BITS = 53

# Packed entries take four bytes if all of them are below this limit, and eight otherwise.
INT_RANGE = 2**31

# Prefix filtering only pays off for users with more products than this. The list of these users is broadcast, so it is
# capped to the heaviest; the rest generate candidate pairs like any other user.
HEAVY_BASKET = 1024
MAX_HEAVY_USERS = 4096

# Each user's ratings are split into chunks of about this size, which are paired in separate tasks.
CHUNK_SIZE = 256
PAIRS_PER_TASK = 500_000

# Packed pairs use little memory, so one packing task produces the input for this many aggregation tasks.
SUM_TASKS_PER_PACKING_TASK = 16


def taste_entries(ratings: DataFrame) -> DataFrame:
    """Return one row per user and rated product, with ``value``: its mean ``rating`` minus the user's ``mean_rating``.

    Each row also has the user's ``n_products`` and ``best_rating``, and ``rater``, a surrogate key local to this table.
    """
    valid_df = filter_valid_ratings(ratings).selectExpr(
        "user_id", "product_id", "double(rating) AS rating"
    )
    regular_df, hot_df = (
        df.groupBy("user_id", "product_id").agg(
            count("*").alias("n"), F.sum("rating").alias("total")
        )
        for df in split_by_key_skew(valid_df, ["user_id"])
    )
    user_window = Window.partitionBy("user_id")
    user_stat_cols = {
        "n_products": count("*").over(user_window),
        "mean_rating": F.sum("total").over(user_window) / F.sum("n").over(user_window),
        "best_rating": F.max(col("total") / col("n")).over(user_window),
        "rater": F.min("rater").over(user_window),
    }
    regular_df = regular_df.withColumn(
        "rater", monotonically_increasing_id()
    ).withColumns(user_stat_cols)
    # The number of hot users is bounded, so both the unpartitioned window and the broadcast stay small.
    agg_exprs = (
        "count(*) AS n_products",
        "sum(total) / sum(n) AS mean_rating",
        "max(total / n) AS best_rating",
    )
    hot_users = hot_df.groupBy("user_id").agg(*map(expr, agg_exprs))
    hot_users = hot_users.withColumn(
        "rater", -row_number().over(Window.orderBy("user_id"))
    )
    entries = regular_df.unionByName(hot_df.join(broadcast(hot_users), "user_id"))
    materialized_df = materialize(
        entries.withColumn("rating", col("total") / col("n")).drop("n", "total"),
        "taste-entries",
    )
    return materialized_df.withColumn("value", col("rating") - col("mean_rating"))


def find_similar_products(
    ratings: DataFrame, neighbours: int = 10, min_common: int = 5
) -> DataFrame:
    """Return each product's nearest neighbours, among those with ``min_common`` shared raters and a positive cosine."""
    require_positive(neighbours=neighbours, min_common=min_common)
    return find_similar_products_from_entries(
        taste_entries(ratings), neighbours, min_common
    )


def find_similar_products_from_entries(
    entries: DataFrame, neighbours: int, min_common: int
) -> DataFrame:
    """Compute ``find_similar_products`` from precomputed ``taste_entries``."""
    users = (
        entries.filter(col("n_products") > HEAVY_BASKET)
        .select("rater", "n_products")
        .distinct()
    )
    heavy_users = top_n(users, [desc("n_products"), "rater"], MAX_HEAVY_USERS)
    flagged_df = entries.join(
        broadcast(heavy_users.select("rater", col("rank").alias("heavy_rank"))),
        "rater",
        "left",
    )
    products = _build_product_table(flagged_df, min_common)
    pairs = _aggregate_co_ratings(_chunk_user_entries(flagged_df, products), min_common)
    similarities = _compute_cosine_similarities(pairs, products, min_common)
    ranked_df = top_n_per_group(
        similarities, ["product_id"], [desc("score"), "neighbour_id"], neighbours
    )
    return ranked_df.select(
        "product_id", "rank", "neighbour_id", "n_common", "similarity"
    )


def _build_product_table(entries: DataFrame, min_common: int) -> DataFrame:
    """Return products that can have a neighbour, with ``code``, vector ``length``, ``heavy`` and ``spared`` entries."""
    product_stats = entries.groupBy("product_id").agg(
        count("*").alias("n_raters"),
        sqrt(F.sum(col("value") * col("value"))).alias("length"),
    )
    heavy_list = sort_array(collect_list(struct("heavy_rank", "value"))).alias("heavy")
    heavy_df = (
        entries.filter("heavy_rank IS NOT NULL").groupBy("product_id").agg(heavy_list)
    )
    eligible_df = product_stats.filter(
        (col("n_raters") >= min_common) & (col("length") >= NOISE_TOLERANCE)
    )
    numbered_df = with_global_row_number(
        eligible_df, ["n_raters", "product_id"]
    ).withColumnRenamed("rank", "serial")
    excluded_raters = F.slice(
        coalesce("heavy", array()), 1, min(min_common, 2**SPARED_BITS) - 1
    )
    sort_key = shiftleft(floor(log2("n_raters")), SERIAL_BITS) + col("serial")
    code = shiftleft(sort_key, SPARED_BITS) + size(excluded_raters)
    derived_cols = {
        "spared": excluded_raters,
        "heavy": map_from_entries("heavy"),
        "code": code,
    }
    return materialize(
        numbered_df.join(heavy_df, "product_id", "left").withColumns(derived_cols),
        "product-codes",
    )


def _serial(code: Column) -> Column:
    return shiftright(code, SPARED_BITS).bitwiseAND(2**SERIAL_BITS - 1)


def _n_slices(spark: SparkSession) -> Column:
    """Return the number of salt buckets for the pairs of the product with code ``p``."""
    return ceil(
        F.pow(2, shiftright("p", SERIAL_BITS + SPARED_BITS))
        / ROWS_PER_SALT_BUCKET.of(spark)
    )


def _explode_chunk_indices() -> Column:
    return explode(sequence(lit(0), col("n_chunks") - 1))


def _chunk_user_entries(entries: DataFrame, products: DataFrame) -> DataFrame:
    """Split each user's entries into ``n_chunks`` rows of parallel arrays ``codes``, ``ratings`` and ``proposes``.

    The arrays are sorted by code, and ``proposes`` flags the entries that generate candidate pairs. The user's
    ``mean_rating`` is stored once per row, since raw ratings repeat and compress far better than mean-centred values.
    """
    codes = products.select(
        "product_id",
        "n_raters",
        "code",
        array_max("spared.heavy_rank").alias("last_spared"),
    )
    generates_pairs = coalesce(col("heavy_rank") > col("last_spared"), lit(True)).alias(
        "proposes"
    )
    n_chunks = ceil(col("n_products") / CHUNK_SIZE).cast("int").alias("n_chunks")
    projected_df = entries.select(
        "product_id", "rater", "rating", "heavy_rank", n_chunks
    )
    chunk = pmod(F.hash("code"), col("n_chunks")).alias("chunk")
    bucketed_df = join_summary(projected_df, codes, ["product_id"], "n_raters").select(
        "rater", "code", "rating", chunk, generates_pairs
    )
    # Repartition first, because a map-side collect_list would cost a sort without reducing the shuffle size.
    by_chunk = bucketed_df.repartition("rater", "chunk").groupBy("rater", "chunk")
    items = sort_array(collect_list(struct("code", "rating", "proposes")))
    arrays = (
        items["code"].alias("codes"),
        items["rating"].alias("ratings"),
        items["proposes"].alias("proposes"),
    )
    users = (
        entries.select("rater", "mean_rating", n_chunks)
        .distinct()
        .withColumn("chunk", _explode_chunk_indices())
    )
    return materialize(
        by_chunk.agg(*arrays).join(users, ["rater", "chunk"]), "rating-chunks"
    )


def _build_tails(chunks: DataFrame, n_tasks: int, entry_type: str) -> DataFrame:
    """Give each pair-generating entry (``p``, ``p_rating``) a ``tail`` per chunk: its user's higher-coded entries."""
    left = chunks.filter(array_contains("proposes", True))
    same_chunk_df = left.repartition(n_tasks, "rater", "chunk").selectExpr(
        "*", "codes AS qs", "ratings AS q_ratings"
    )
    replicated_df = (
        left.filter("n_chunks > 1")
        .withColumn("j", _explode_chunk_indices())
        .filter("j != chunk")
    )
    right = chunks.filter("n_chunks > 1").selectExpr(
        "rater", "chunk AS j", "codes AS qs", "ratings AS q_ratings"
    )
    cross_chunk_df = replicated_df.repartition(n_tasks, "rater", "j").join(
        right.hint("merge"), ["rater", "j"]
    )
    n_lower = size(F.filter("qs", lambda q: q < col("p")))
    return _pack_tails(same_chunk_df, col("index") + 1, entry_type).union(
        _pack_tails(cross_chunk_df, n_lower, entry_type)
    )


def _pack_tails(
    chunk_pairs: DataFrame, n_skipped: Column, entry_type: str
) -> DataFrame:
    """Encode each tail entry as its product's serial number times the number of ``levels``, plus its rating's index."""

    def pack(code: Column, rating: Column) -> Column:
        return (
            _serial(code) * size("levels") + array_position("levels", rating) - 1
        ).cast(entry_type)

    levels_df = chunk_pairs.withColumn(
        "levels", sort_array(array_distinct("q_ratings"))
    )
    packed_df = levels_df.withColumn("packed", zip_with("qs", "q_ratings", pack))
    entries = packed_df.select("*", posexplode("codes").alias("index", "p")).filter(
        get("proposes", "index")
    )
    p_rating = get("ratings", "index").alias("p_rating")
    tail = F.slice("packed", n_skipped + 1, size("packed")).alias("tail")
    return entries.filter(n_skipped < size("packed")).select(
        "rater", "p", "mean_rating", p_rating, "levels", tail
    )


def _aggregate_co_ratings(chunks: DataFrame, min_common: int) -> DataFrame:
    """Return pairs that may reach ``min_common`` raters, with ``n`` and ``dot`` over the raters not excluded by ``p``.

    ``p`` is the code of the less popular product, and ``q`` is the serial number of the other.
    """
    spark = chunks.sparkSession
    estimated_pairs = expr(
        "array_size(array_remove(proposes, false)) * double(array_size(codes)) * n_chunks / 2"
    )
    agg_exprs = (
        F.sum(estimated_pairs),
        F.max(_serial(array_max("codes"))),
        F.max(size(array_distinct("ratings"))),
    )
    n_pairs, max_serial, max_levels = chunks.agg(*map(zeroifnull, agg_exprs)).first()
    entry_type = "int" if (max_serial + 1) * max_levels <= INT_RANGE else "long"
    target_partitions = min(
        int(n_pairs // PAIRS_PER_TASK),
        MAX_TASKS_PER_SHUFFLE_PARTITION * SHUFFLE_PARTITIONS.of(spark),
    )
    min_partitions = fixed_partitions_for(chunks)
    n_slices = _n_slices(spark)
    can_reach_min_common = (
        col("n") + col("p").bitwiseAND(2**SPARED_BITS - 1) >= min_common
    )
    term = "(p_rating - mean_rating) * (get(levels, int(entry % size(levels))) - mean_rating) AS term"
    per_slice_df = (
        _build_tails(
            chunks,
            max(min_partitions, target_partitions // SUM_TASKS_PER_PACKING_TASK),
            entry_type,
        )
        .withColumn("slice", pmod(xxhash64("rater"), n_slices))
        .repartition(max(min_partitions, target_partitions), "p", "slice")
        .withColumn("entry", explode("tail"))
        .selectExpr("p", "slice", "entry div size(levels) AS q", term)
        .groupBy("p", "slice", "q")
        .agg(count("*").alias("n"), F.sum("term").alias("dot"))
    )
    # The raters of a very popular p are spread across several slices, so its pairs cannot be filtered yet.
    candidates_df = per_slice_df.filter(can_reach_min_common | (n_slices > 1))
    # Salt and repartition so that the attributes of p can be joined without reshuffling the pairs.
    salted_df = candidates_df.withColumn(
        SALT_COLUMN, pmod(col("q"), n_slices)
    ).repartition("p", SALT_COLUMN)
    return (
        salted_df.groupBy("p", SALT_COLUMN, "q")
        .agg(F.sum("n").alias("n"), F.sum("dot").alias("dot"))
        .filter(can_reach_min_common)
    )


def _compute_cosine_similarities(
    pairs: DataFrame, products: DataFrame, min_common: int
) -> DataFrame:
    """Return both directions of every pair with enough raters and a positive ``score`` (the rounded ``similarity``)."""
    p_products = products.selectExpr(
        "code AS p", "product_id AS p_id", "length AS p_length", "spared"
    )
    q_products = products.selectExpr(
        "serial AS q", "n_raters", "product_id AS q_id", "length AS q_length", "heavy"
    )
    pairs = pairs.join(
        replicate_for_salts(p_products, _n_slices(pairs.sparkSession)),
        ["p", SALT_COLUMN],
    ).drop(SALT_COLUMN)
    pairs = join_summary(pairs, q_products, ["q"], "n_raters")
    excluded_indices = range(min(min_common, 2**SPARED_BITS) - 1)
    terms = [
        expr(f"get(spared, {i}).value * heavy[get(spared, {i}).heavy_rank]")
        for i in excluded_indices
    ]
    n_common = sum((isnotnull(term).cast("int") for term in terms), col("n"))
    similarity = sum(map(zeroifnull, terms), col("dot")) / (
        col("p_length") * col("q_length")
    )
    return (
        pairs.withColumn("n_common", n_common)
        .filter(col("n_common") >= min_common)
        .withColumn("similarity", evaluate_once(similarity))
        .withColumn("score", evaluate_once(round_for_ranking("similarity")))
        .filter(col("score") > 0)
        .selectExpr(
            "stack(2, p_id, q_id, q_id, p_id) AS (product_id, neighbour_id)",
            "n_common",
            "similarity",
            "score",
        )
    )
