"""Streams that maintain trip counts, actuals, the prediction log and prediction-actual pairs.

Trips and corrections can arrive arbitrarily late, so no watermark could safely evict streaming state.
State is kept in the stored tables instead: each micro-batch is reduced and appended as a new run,
without reading or rewriting existing data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, first, lit, row_number
from pyspark.sql.streaming import StreamingQuery

from zonecast.functions.clock import floor_hour
from zonecast.functions.numeric import is_finite
from zonecast.operators.actuals import (
    find_hot_zone_hours,
    is_valid_pair,
    join_zone_hours,
    newest_actuals,
    posts_to_actuals,
)
from zonecast.operators.trips import PICKUP_TIME, PICKUP_ZONE, count_hourly_trips
from zonecast.session import repartition_by_row_count
from zonecast.sources.stores import MergedTable
from zonecast.sources.workspace import Workspace
from zonecast.streaming.runner import start_stream


def _sum_trip_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("zone_id", "hour_ts").agg(
        F.sum("trip_count").alias("trip_count")
    )


class HourlyDemandStream:
    """Streaming aggregation of trips into counts per zone and hour."""

    def __init__(self, workspace: Workspace):
        self.folder = workspace.root.child("streams/hourly_demand")
        schema = "zone_id bigint, hour_ts timestamp_ntz, trip_count bigint"
        self.counts = MergedTable(
            self.folder.child("counts"),
            schema,
            "hour_ts",
            _sum_trip_counts,
            workspace.grain,
        )

    def start(self, trips: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the stream. Without an ``interval``, it processes the available data and stops."""
        projected_df = trips.select(PICKUP_TIME, PICKUP_ZONE, "trip_distance")
        return start_stream(
            projected_df, self.folder.child("checkpoint"), self.apply, interval
        )

    def apply(self, trips: DataFrame, batch: str) -> None:
        """Add one micro-batch's trip counts to the stored totals."""
        self.counts.add(count_hourly_trips(trips), batch)

    def read(self) -> DataFrame:
        """Return the current trip counts per zone and hour."""
        return self.counts.read()


def start_actuals_stream(
    workspace: Workspace, posts: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert a stream of posted counts into the workspace's demand store."""
    checkpoint_dir = workspace.root.child("streams/actuals/checkpoint")
    return start_stream(
        posts.drop("received_at"),
        checkpoint_dir,
        workspace.demand.apply_posts,
        interval,
    )


def start_prediction_stream(
    workspace: Workspace, scored: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append a stream of scored rows to the workspace's prediction log with exactly-once semantics."""
    checkpoint_dir = workspace.root.child("streams/predictions/checkpoint")
    return start_stream(
        scored, checkpoint_dir, workspace.predictions.create().append, interval
    )


class PairStream:
    """Streaming join of predictions and posted counts, regardless of arrival order.

    The table stores every prediction with the latest post for its zone-hour, if any, along with posts
    that have no matching prediction yet. Merging runs recomputes the join, so a late correction updates
    existing pairs, and a placeholder post excludes them from reads until the next observed count arrives.
    """

    _KEY, _POST = ("zone_id", "hour_ts"), ("post_id", "trip_count", "is_actual")
    _PREDICTION = (*_KEY, "logged_at", "predicted_demand")

    def __init__(self, workspace: Workspace, name: str = "pairs"):
        self.folder = workspace.root.child(f"streams/{name}")
        schema = (
            "zone_id bigint, hour_ts timestamp_ntz, logged_at timestamp_ntz, predicted_demand double, "
            "post_id bigint, trip_count double, is_actual int"
        )
        self.pairs = MergedTable(
            self.folder.child("pairs"), schema, "hour_ts", self._paired, workspace.grain
        )

    def _paired(self, df: DataFrame) -> DataFrame:
        """Match each prediction to the latest post for its zone-hour.

        Uses a single shuffle, falling back to a salted join only if there are hot keys.
        """
        df = df.dropna(subset=self._KEY)
        if hot_keys := find_hot_zone_hours(df):
            all_posts = df.dropna("all", subset=self._POST).withColumn(
                "n_posts", lit(1)
            )
            posts = newest_actuals(all_posts).drop("n_posts")
            predictions = df.filter("predicted_demand IS NOT NULL").select(
                *self._PREDICTION
            )
            return join_zone_hours(predictions, posts, "left", hot_keys).unionByName(
                posts, allowMissingColumns=True
            )
        latest_first = Window.partitionBy(*self._KEY).orderBy(
            desc("post_id"), desc("is_actual")
        )
        full_window = latest_first.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        unmatched = (row_number().over(latest_first) == 1) & (
            count("predicted_demand").over(full_window) == 0
        )
        paired_df = repartition_by_row_count(df, df.count(), *self._KEY).select(
            *self._PREDICTION,
            *(first(c).over(full_window).alias(c) for c in self._POST),
            unmatched.alias("waits"),
        )
        return paired_df.filter("predicted_demand IS NOT NULL OR waits").drop("waits")

    def start(
        self, predictions: DataFrame, posts: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the stream. Without an ``interval``, it processes the available data and stops."""
        scored = predictions.filter(is_finite("predicted_demand")).withColumn(
            "hour_ts", floor_hour("target_ts")
        )
        combined_df = scored.select(*self._PREDICTION).unionByName(
            posts_to_actuals(posts), allowMissingColumns=True
        )
        return start_stream(
            combined_df, self.folder.child("checkpoint"), self.apply, interval
        )

    def apply(self, df: DataFrame, batch: str) -> None:
        """Store one micro-batch of predictions and posts."""
        self.pairs.add(df, batch)

    def read(self) -> DataFrame:
        """Return the prediction-actual pairs whose latest post is an observed, finite count."""
        return self.pairs.read().filter(is_valid_pair()).drop("is_actual", "n_posts")
