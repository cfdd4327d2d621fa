"""Streaming tables over labelled points. Rows without a label or a valid vector are ignored."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from trimeter.arguments import require_positive
from trimeter.functions.draws import DEFAULT_SEED, portable_draw
from trimeter.operators.clustering.centres import Centres, moment_aggregates
from trimeter.operators.clustering.points import select_cluster_members, usable_points
from trimeter.operators.clustering.silhouette import score_points
from trimeter.plans.ranking import top_n_per_group
from trimeter.sinks.tables import MergedTable, StoredTable
from trimeter.streaming.live import LiveTable, StreamingAggregateTable


class StreamingClusterProfiles(StreamingAggregateTable):
    """Tracks each cluster's size, ``centroid``, ``cohesion`` (mean squared pairwise distance) and ``last_observed_at``."""

    def __init__(self, spark: SparkSession, folder: str, dimension: int):
        super().__init__(spark, folder)
        self._dimension = dimension
        self.result = self.totals = MergedTable(
            spark, f"{folder}/profiles", self._latest
        )

    def read(self) -> DataFrame:
        cohesion = (2 * col("sse") / col("n_points")).alias("cohesion")
        return self.result.read().select(
            "cluster_id", "n_points", "centroid", cohesion, "last_observed_at"
        )

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        members_df = usable_points(stream_df, self._dimension).filter(
            col("cluster_id").isNotNull()
        )
        last_observed_at = F.max("observed_at").alias("last_observed_at")
        return members_df.groupBy("cluster_id").agg(
            *moment_aggregates(self._dimension), last_observed_at
        )

    @staticmethod
    def _latest(df: DataFrame) -> DataFrame:
        latest_record = max_by(
            struct(*df.drop("cluster_id").columns), "n_points"
        ).alias("newest")
        return (
            df.groupBy("cluster_id").agg(latest_record).select("cluster_id", "newest.*")
        )


class StreamingClusterSample(LiveTable):
    """Maintains a uniform sample of exactly ``t`` points per cluster (all points if fewer), with ``cluster_size``.

    Keeps the points with the lowest seeded random values (bottom-k sampling), so cluster sizes are not needed up front.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        dimension: int,
        t: int,
        seed: int = DEFAULT_SEED,
    ):
        require_positive(t=t)
        super().__init__(spark, folder)
        self._dimension = dimension
        self._t = t
        self._seed = seed
        self.result = StoredTable(spark, f"{folder}/sample")

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        return select_cluster_members(usable_points(stream_df, self._dimension))

    def _update(self, batch_df: DataFrame, load_id: str) -> None:
        candidates_df = batch_df
        counts_df = batch_df.select("cluster_id", lit(1).alias("cluster_size"))
        if self.result.loads:
            previous_df = self.result.read()
            candidates_df = candidates_df.union(previous_df.select(*batch_df.columns))
            counts_df = counts_df.union(
                previous_df.select(*counts_df.columns).distinct()
            )
        sort_keys = [portable_draw(col("point_id"), self._seed), "point_id"]
        sample_df = top_n_per_group(candidates_df, ["cluster_id"], sort_keys, self._t)
        sizes_df = counts_df.groupBy("cluster_id").agg(
            F.sum("cluster_size").alias("cluster_size")
        )
        self.result.replace(
            sample_df.join(sizes_df, "cluster_id").select(
                *batch_df.columns, "cluster_size"
            ),
            load_id,
        )


class StreamingPointScores(LiveTable):
    """Computes ``a``, ``b`` and ``silhouette`` for each incoming point against the static clustering ``members``.

    ``a`` and the silhouette are null for a point whose cluster has no members. Scored points never become members.
    Rows matching the ``skip`` condition, such as the members themselves, are not scored.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        members: DataFrame,
        skip: Column | None = None,
    ):
        super().__init__(spark, folder)
        self._skip = skip
        self._centres = Centres.of_members(members)
        self.result = StoredTable(spark, f"{folder}/scores")

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        filtered_df = (
            stream_df
            if self._skip is None
            else stream_df.filter(~self._skip.eqNullSafe(True))
        )
        return select_cluster_members(
            usable_points(filtered_df, self._centres.dimension)
        )

    def _update(self, batch_df: DataFrame, load_id: str) -> None:
        self.result.append(
            score_points(batch_df, self._centres).drop("features", "rival_id"), load_id
        )
