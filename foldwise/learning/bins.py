"""Feature discretization for tree splits: quantile bins for numeric features and level codes for categorical ones."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, least, lit

from foldwise.functions.sql_text import double_literal, quote_identifier
from foldwise.learning.rows import Batch
from foldwise.operators.ordering import top_n_per_group, running_totals
from foldwise.runtime import run_concurrently

MISSING_CODE = 0
MAX_BINS = 254
DEFAULT_BINS = 32
DEFAULT_LEVELS = 64

# With few edges and many values, one vectorized comparison per edge is faster than a binary search per value.
_MOST_COMPARED_EDGES = 64
_FEWEST_COMPARED_VALUES = 2_000


@dataclass(frozen=True, eq=False)
class Bins:
    """Maps feature values to integer bin codes.

    Code 0 means missing. A numeric value is encoded as 1 plus the number of its feature's edges at or below it.

    ``levels`` holds the sorted levels of each categorical feature, keyed by feature index. A level is encoded as
    1 plus its index in that array, and all unlisted values share the code after the last level.
    """

    features: tuple[str, ...]
    edges: tuple[np.ndarray, ...]
    levels: Mapping[int, np.ndarray] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        max_bins: int,
        n_rows: int,
        categories: Sequence[str] = (),
        max_levels: int = DEFAULT_LEVELS,
    ) -> Bins:
        """Compute bin edges from exact counts over all rows, so they do not depend on the partitioning.

        A feature with at most ``max_bins`` distinct values gets one bin per value, however rare. Other numeric
        features get equal-frequency bins, with each value's count capped at the size of one bin. Categorical
        features keep their ``max_levels`` most frequent levels.
        """
        if not (2 <= max_bins <= MAX_BINS and 2 <= max_levels <= MAX_BINS):
            raise ValueError(
                f"The number of bins or levels has to be between 2 and {MAX_BINS}."
            )

        def unpivot_features(is_categorical: bool) -> DataFrame:
            values = (
                (
                    quote_identifier(feature)
                    if (feature in categories) == is_categorical
                    else "NULL"
                )
                for feature in features
            )
            array_sql = f"array({', '.join(values)}, double(NULL))"
            return df.selectExpr(
                f"posexplode({array_sql}) AS (feature, value)"
            ).dropna()

        jobs = [
            partial(
                _compute_bin_lower_bounds, unpivot_features(False), max_bins, n_rows
            )
        ]
        jobs.append(
            partial(_most_frequent_levels, unpivot_features(True), max_levels)
            if categories
            else dict
        )
        lower_bounds, levels = run_concurrently(df.sparkSession, jobs)
        edges = tuple(
            np.array(lower_bounds.get(idx, [])[1:]) for idx in range(len(features))
        )
        return cls(
            tuple(features),
            edges,
            {idx: np.array(feature_levels) for idx, feature_levels in levels.items()},
        )

    @cached_property
    def widths(self) -> np.ndarray:
        """The number of codes per feature. A feature without edges gets an extra code, which ``transform`` may use."""
        return np.array(
            [
                max(len(self.levels.get(idx, edges)), 1) + 2
                for idx, edges in enumerate(self.edges)
            ]
        )

    @cached_property
    def width(self) -> int:
        """The maximum number of codes across all features."""
        return int(self.widths.max())

    def code(self, feature_idx: int, values: np.ndarray) -> np.ndarray:
        if (levels := self.levels.get(feature_idx)) is None:
            edges = self.edges[feature_idx]
            if (
                len(edges) <= _MOST_COMPARED_EDGES
                and np.size(values) >= _FEWEST_COMPARED_VALUES
            ):
                codes = (~np.isnan(values)).view(np.uint8)
                for edge in edges:
                    codes += (values >= edge).view(np.uint8)
                return codes
            indices = np.searchsorted(edges, values, side="right")
        else:
            indices = np.searchsorted(levels, values)
            indices = np.where(
                levels.take(indices, mode="clip") == values, indices, len(levels)
            )
        return np.where(np.isnan(values), MISSING_CODE, indices + 1)

    def encode(self, batch: Batch) -> np.ndarray:
        """Return the bin codes with shape (features, rows). Features absent from the batch are encoded as missing."""

        def compute() -> np.ndarray:
            codes = np.full((len(self.features), batch.size), MISSING_CODE, np.uint8)
            for idx, feature in enumerate(self.features):
                if feature in batch.columns:
                    codes[idx] = self.code(idx, batch.columns[feature])
            return codes

        return batch.remember(self, compute)

    def distinct(self, batch: Batch) -> tuple[Batch, np.ndarray]:
        """Deduplicate rows by their bin codes. Return the distinct rows and each input row's index among them."""

        def compute() -> tuple[Batch, np.ndarray]:
            code_buffer = pa.py_buffer(self.encode(batch).T.tobytes())
            encoded = pa.Array.from_buffers(
                pa.binary(len(self.features)), batch.size, [None, code_buffer]
            ).dictionary_encode()
            inverse = encoded.indices.to_numpy().astype(np.intp)
            unique_indices = np.empty(len(encoded.dictionary), np.intp)
            unique_indices[inverse] = np.arange(batch.size)
            return (
                Batch(
                    len(unique_indices),
                    {
                        name: values.take(unique_indices)
                        for name, values in batch.columns.items()
                    },
                ),
                inverse,
            )

        return batch.remember(self.widths, compute)

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with their bin codes."""
        # Imported lazily because workers also load this module, and importing MLlib takes them about a second.
        from pyspark.ml.feature import Bucketizer

        bucket_cols = [f"_bucket_{idx}" for idx in range(len(self.features))]
        # Bucketizer requires at least two buckets, so features without edges get a dummy edge at the largest float.
        splits = [
            [-math.inf, *(edges.tolist() or [np.finfo(float).max.item()]), math.inf]
            for edges in self.edges
        ]
        bucketizer = Bucketizer(
            splitsArray=splits, inputCols=list(self.features), outputCols=bucket_cols
        )
        codes = {
            f: expr(f"ifnull(smallint({b} + 1), {MISSING_CODE}S)")
            for f, b in zip(self.features, bucket_cols)
        }
        codes |= {
            self.features[idx]: _encode_level(self.features[idx], levels)
            for idx, levels in self.levels.items()
        }
        return bucketizer.transform(df).withColumns(codes).drop(*bucket_cols)


def _encode_level(feature: str, levels: np.ndarray) -> Column:
    position_sql = f"array_position(array({', '.join(map(double_literal, levels))}), {quote_identifier(feature)})"
    return expr(
        f"ifnull(smallint(pmod({position_sql} - 1, {len(levels) + 1}) + 1), {MISSING_CODE}S)"
    )


def _compute_bin_lower_bounds(
    cells: DataFrame, max_bins: int, n_rows: int
) -> dict[int, list[float]]:
    capped_mass = least(count("*") * max_bins, lit(n_rows))
    counts_df = cells.groupBy("feature", "value").agg(
        capped_mass.alias("mass"), lit(1).alias("values")
    )
    quantile_bin_sql = f"floor((running_mass - mass / 2) / total_mass * {max_bins})"
    bin_id = expr(f"if(total_values <= {max_bins}, running_values, {quantile_bin_sql})")
    cumulative_df = running_totals(
        counts_df, ["feature"], ["value"], ["mass", "values"]
    )
    return _collect_by_feature(
        cumulative_df.groupBy("feature", bin_id).agg(F.min("value").alias("value"))
    )


def _most_frequent_levels(cells: DataFrame, max_levels: int) -> dict[int, list[float]]:
    counts_df = cells.groupBy("feature", "value").count()
    return _collect_by_feature(
        top_n_per_group(
            counts_df, ["feature"], [desc("count"), "value"], max_levels, "place"
        )
    )


def _collect_by_feature(small_df: DataFrame) -> dict[int, list[float]]:
    values: dict[int, list[float]] = {}
    for feature, value in sorted(small_df.select("feature", "value").collect()):
        values.setdefault(feature, []).append(value)
    return values
