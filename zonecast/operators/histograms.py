"""Bin values using reference histograms and compare the current and reference distributions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    expr,
    get,
    lit,
    posexplode,
    sequence,
    transform,
    when,
)

from zonecast.config import DEFAULTS
from zonecast.errors import DataError
from zonecast.functions.numeric import finite_or_null, is_finite, kl_term, psi_term
from zonecast.functions.slots import lookup_by_slot, melt, with_bucket_index


def equal_width_edges(low: Column, high: Column, n_bins: int) -> Column:
    """Return equal-width bin edges from ``low`` to ``high``, padding a zero-width range by 0.5 on each side."""
    margin = when(low == high, 0.5).otherwise(0.0)
    low, high = low - margin, high + margin
    lower_edges = transform(
        sequence(lit(0), lit(n_bins - 1)),
        lambda index: low + index * ((high - low) / n_bins),
    )
    return array_append(lower_edges, high)


@dataclass(frozen=True)
class Histogram:
    """The reference distribution of one numeric feature."""

    feature: str
    edges: tuple[float, ...]
    counts: tuple[int, ...]

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.counts) + 1:
            raise DataError(
                f"the histogram of {self.feature} has {len(self.edges)} edges for {len(self.counts)} bins"
            )

    @classmethod
    def from_profile(cls, profile: Row) -> Histogram | None:
        """Build the histogram of a profile row, or return ``None`` if it is missing or empty."""
        counts = tuple(count or 0 for count in profile.bin_counts or ())
        if not profile.bin_edges or sum(counts) <= 0:
            return None
        return cls(profile.feature, tuple(profile.bin_edges), counts)

    @property
    def shares(self) -> list[float]:
        """The fraction of values in each bin."""
        total = sum(self.counts)
        return [count / total for count in self.counts]


class Histograms:
    """A collection of histograms whose bin counts are computed in a single pass.

    The ``slot`` column holds the index of a row's histogram. Bin counts are stored in columns
    ``bin_0``, ``bin_1`` and so on, and are additive across tasks, hours and micro-batches.
    """

    def __init__(self, histograms: Iterable[Histogram]):
        self.items = list(histograms)
        self.width = max((len(histogram.counts) for histogram in self.items), default=1)
        self.bin_columns = [f"bin_{index}" for index in range(self.width)]

    @property
    def features(self) -> list[str]:
        """The feature names in slot order."""
        return [histogram.feature for histogram in self.items]

    def feature(self) -> Column:
        """Return the feature name for the row's slot."""
        return lookup_by_slot(self.features, "string")

    def reference_shares(self) -> Column:
        """Return the reference bin shares for the row's slot."""
        return lookup_by_slot(
            [histogram.shares for histogram in self.items], "array<double>"
        )

    def count(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute bin counts per key and slot from the column named after each histogram's feature."""
        return self.count_values(melt(rows, keys, self.features), keys)

    def count_values(self, values: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute bin counts of finite ``value`` per key and slot. Out-of-range values go to the first or last bin."""
        inner_edges = lookup_by_slot(
            [histogram.edges[1:-1] for histogram in self.items], "array<double>"
        )
        binned = with_bucket_index(
            values.filter(is_finite("value")),
            "bin",
            "value",
            inner_edges,
            self.width - 1,
        )
        count_exprs = (
            f"count(*) FILTER (WHERE bin = {index}) AS {name}"
            for index, name in enumerate(self.bin_columns)
        )
        return binned.groupBy(*keys, "slot").agg(*map(expr, count_exprs))

    def compare(self, counts: DataFrame) -> DataFrame:
        """Add ``feature``, ``n_values``, ``psi`` and ``kl`` to bin counts, dropping rows whose bins are all empty."""
        bins = expr(f"array({', '.join(self.bin_columns)})")

        def sum_terms(term_fn) -> Column:
            terms = transform(
                self.reference_shares(),
                lambda share, index: term_fn(
                    get("_bins", index) / col("n_values"), share
                ),
            )
            return aggregate(terms, lit(0.0), lambda acc, x: acc + x)

        n_values = aggregate(bins, lit(0).cast("long"), lambda acc, x: acc + x)
        return (
            counts.withColumns({"_bins": bins, "n_values": n_values})
            .filter("n_values > 0")
            .withColumns(
                {
                    "feature": self.feature(),
                    "psi": sum_terms(psi_term),
                    "kl": sum_terms(kl_term),
                }
            )
            .drop("_bins")
        )

    def contributions(self, counts: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the current share, reference share and PSI contribution per key, feature and bin."""
        bins = self.compare(counts).select(
            *keys,
            "feature",
            col("n_values").alias("total"),
            array(*self.bin_columns).alias("counts"),
            posexplode(self.reference_shares()).alias("bin", "reference_share"),
        )
        bin_count = get("counts", "bin")
        current_share = bin_count / col("total")
        return bins.select(
            *keys,
            "feature",
            "bin",
            bin_count.alias("n_values"),
            current_share.alias("current_share"),
            "reference_share",
            psi_term(current_share, col("reference_share")).alias("psi_term"),
        )


def fit_histograms(
    rows: DataFrame,
    features: Sequence[str],
    n_bins: int = DEFAULTS.snapshot.histogram_bins,
) -> Histograms:
    """Fit equal-width histograms to each feature's finite values in two scans, skipping features that have none."""
    by_slot = (
        melt(rows, [], [finite_or_null(name) for name in features])
        .dropna()
        .groupBy("slot")
    )
    edges = dict(
        by_slot.agg(equal_width_edges(F.min("value"), F.max("value"), n_bins)).collect()
    )
    empty = Histograms(
        Histogram(features[slot], tuple(edges[slot]), (0,) * n_bins)
        for slot in sorted(edges)
    )
    counts = {
        slot: tuple(bin_counts) for slot, *bin_counts in empty.count(rows, []).collect()
    }
    return Histograms(
        replace(histogram, counts=counts[slot])
        for slot, histogram in enumerate(empty.items)
    )
