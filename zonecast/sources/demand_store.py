"""Storage for the current trip count per zone and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame

from zonecast.operators.actuals import merged_actuals, newest_actuals, posts_to_actuals
from zonecast.sources.files import Folder
from zonecast.sources.stores import Grain, MergedTable

SCHEMA = "zone_id bigint, hour_ts timestamp_ntz, post_id bigint, trip_count double, is_actual int, n_posts bigint"


class DemandStore(MergedTable):
    """Hourly demand per zone. ``post_id`` identifies a row's source post, or is null for counts aggregated from trips."""

    def __init__(self, folder: Folder, grain: Grain = "month"):
        super().__init__(
            folder, SCHEMA, "hour_ts", newest_actuals, grain, merged_actuals
        )

    def apply_posts(self, posts_df: DataFrame, batch: str = "") -> None:
        """Upsert posted counts, keeping the highest ``post_id`` regardless of arrival order."""
        self.add(posts_to_actuals(posts_df), batch)

    def put_counts(self, demand_df: DataFrame, batch: str = "") -> None:
        """Upsert observed hourly counts, overwriting any existing row for the same zone and hour."""
        observed = demand_df.selectExpr(
            "zone_id",
            "hour_ts",
            "bigint(null) AS post_id",
            "double(trip_count) AS trip_count",
            "1 AS is_actual",
            "0L AS n_posts",
        )
        self.merge(observed, _overwrite_hours, batch)


def _overwrite_hours(stored: DataFrame, observed: DataFrame) -> DataFrame:
    """Upsert by zone and hour. The merge hint avoids broadcasting a dense grid far larger than its source counts."""
    return stored.join(
        observed.hint("merge"), ["zone_id", "hour_ts"], "left_anti"
    ).unionByName(observed)
