"""Screen thousands of features at once by correlation, linear dependence and a user-supplied scorer."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrow_udf,
    col,
    concat,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    struct,
    transform,
)

from foldwise.operators.aggregates import Aggregate
from foldwise.operators.encoding import dummy_name
from foldwise.operators.moments import Moments, independent_columns
from foldwise.operators.wide import (
    Tiling,
    as_matrix,
    as_vector,
    cross_product_tiles,
    assemble_tiles,
)
from foldwise.preprocessing.components import (
    DEFAULT_EXPLAINED_VARIANCE,
    count_components_for_variance,
)
from foldwise.runtime import (
    collect_bounded,
    run_concurrently,
    materialize,
    ship_package,
)
from foldwise.selection.scorers import KeepPredicate, score_features

# The linear dependence check and the eigenvalues need the full feature-by-feature matrix on the driver.
MAX_FEATURES = 20_000
MAX_CLASSES = 1_000


@dataclass(frozen=True)
class WideTable:
    """A materialized table with a key, a label, dense features (``numbers``) and active one-hot indices (``ones``)."""

    rows: DataFrame
    key: str
    label: str
    features: tuple[str, ...]
    n_numbers: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        label: str,
        numeric_cols: Sequence[str],
        categorical_cols: Mapping[str, Column],
        max_features: int = MAX_FEATURES,
    ) -> WideTable:
        """Build a table from the rows that have no missing label or numeric feature.

        Each categorical column is a string array of any length. Numeric features come first, followed by one-hot
        indicators for each categorical column's non-null values in UTF-8 byte order.
        """

        def build_levels(index: int, col_name: str, values: Column) -> Column:
            def to_level_struct(value: Column) -> Column:
                return struct(
                    lit(index).alias("no"),
                    dummy_name(lit(col_name), value).alias("name"),
                )

            return transform(array_distinct(array_compact(values)), to_level_struct)

        empty_levels = expr("CAST(array() AS array<struct<no int, name string>>)")
        levels = concat(
            empty_levels,
            *(
                build_levels(i, *item)
                for i, item in enumerate(categorical_cols.items())
            ),
        )
        complete_df = df.dropna(subset=[label, *numeric_cols])
        features_df = complete_df.select(
            key, label, as_vector(numeric_cols).alias("numbers"), levels.alias("levels")
        )
        distinct_levels = collect_bounded(
            features_df.select(inline("levels")).distinct(),
            "indicators",
            max_features - len(numeric_cols),
        )
        features = (
            *numeric_cols,
            *(
                name
                for _, name in sorted(
                    distinct_levels, key=lambda row: (row.no, row.name.encode())
                )
            ),
        )

        @arrow_udf("array<int>")
        def to_feature_indices(names: pa.Array) -> pa.Array:
            indices = pc.index_in(
                names.values, pa.array(features, names.type.value_type)
            )
            return pa.ListArray.from_arrays(names.offsets, indices)

        encoded_df = materialize(
            features_df.withColumn("ones", to_feature_indices("levels.name")).drop(
                "levels"
            )
        )
        return cls(encoded_df, key, label, features, len(numeric_cols))

    def value_counts(self) -> DataFrame:
        """Count rows by ``label``, ``feature_no`` and ``value``. Indicator zeros are derived from the class totals."""
        df = self.rows.withColumnRenamed(self.label, "label")
        numeric_df = df.select(
            "label", posexplode("numbers").alias("feature_no", "value")
        )
        class_counts = collect_bounded(
            df.groupBy("label").count(), "classes", MAX_CLASSES
        )
        if not class_counts:
            return numeric_df.groupBy(numeric_df.columns).count()
        active_counts_df = (
            df.select("label", explode("ones").alias("feature_no"))
            .groupBy("label", "feature_no")
            .count()
        )
        totals = array(
            *(
                struct(lit(label).alias("label"), lit(n).alias("rows"))
                for label, n in class_counts
            )
        )
        indicator_counts_df = (
            df.sparkSession.range(self.n_numbers, len(self.features))
            .select(col("id").cast("int").alias("feature_no"), inline(totals))
            .join(active_counts_df, ["label", "feature_no"], "left")
            .selectExpr(
                "label",
                "feature_no",
                "stack(2, 1D, count, 0D, rows - ifnull(count, 0)) AS (value, count)",
            )
        )
        return (
            numeric_df.groupBy(numeric_df.columns)
            .count()
            .unionByName(indicator_counts_df.where("count > 0"))
        )

    def narrowed(self, feature_mask: Sequence[bool]) -> DataFrame:
        """Return the key, the label and a ``features`` map of the selected features, omitting indicators that are 0."""
        ship_package(self.rows.sparkSession)
        names = self.features
        is_selected = np.array(feature_mask)
        n_numeric = self.n_numbers

        @arrow_udf("map<string, double>")
        def build_feature_map(
            numeric_values: pa.Array, active_indices: pa.Array
        ) -> pa.Array:
            n_rows = len(numeric_values)
            row_idx = np.append(
                np.repeat(np.arange(n_rows), n_numeric),
                pc.list_parent_indices(active_indices),
            )
            feature_idx = np.append(
                np.tile(np.arange(n_numeric), n_rows), active_indices.flatten()
            )
            values = np.append(
                as_matrix(numeric_values), np.ones(len(active_indices.flatten()))
            )
            order = np.flatnonzero(is_selected[feature_idx])
            order = order[row_idx[order].argsort(kind="stable")]
            offsets = np.searchsorted(row_idx[order], np.arange(n_rows + 1)).astype(
                np.int32
            )
            return pa.MapArray.from_arrays(
                offsets, pa.array(names).take(feature_idx[order]), values[order]
            )

        return self.rows.select(
            self.key, self.label, build_feature_map("numbers", "ones").alias("features")
        )


@dataclass(frozen=True)
class ScreeningResult:
    """Feature screening results. Each list has one entry per feature; ``correlations`` has one row per feature pair."""

    max_correlation: list[float | None]
    redundant: list[bool]
    scores: list[Row | None]
    kept: list[bool]
    n_components: int
    correlations: DataFrame


def screen_features(
    table: WideTable,
    scorer: Aggregate,
    should_keep: KeepPredicate,
    explained_variance: float = DEFAULT_EXPLAINED_VARIANCE,
) -> ScreeningResult:
    """Select features that pass ``should_keep`` and are linearly independent of earlier ones (with no intercept)."""
    n_features = len(table.features)
    first_row = table.rows.select("numbers").first()
    # Shift by an actual row so that integers stay integers and constant features become exactly 0.
    origin = np.zeros(n_features)
    origin[: table.n_numbers] = first_row.numbers if first_row else 0

    def compute_moments() -> tuple[DataFrame, Moments]:
        tiles_df = materialize(
            cross_product_tiles(table.rows, n_features, origin[: table.n_numbers])
        )
        return tiles_df, (
            Moments.from_products(assemble_tiles(tiles_df, n_features), origin)
            if first_row
            else Moments.empty(n_features)
        )

    def compute_scores() -> list[Row | None]:
        scores_by_feature = {
            row.feature_no: row
            for row in score_features(
                table.value_counts(), ["feature_no"], scorer
            ).collect()
        }
        return [scores_by_feature.get(i) for i in range(n_features)]

    (tiles_df, moments), scores = run_concurrently(
        table.rows.sparkSession, [compute_moments, compute_scores]
    )
    independent = set(independent_columns(moments.gram))
    norms = np.sqrt(np.diag(moments.scatter))
    non_constant = np.flatnonzero(norms)
    correlations = moments.scatter[np.ix_(non_constant, non_constant)]
    correlations /= norms[non_constant]
    correlations /= norms[non_constant, None]
    n_components = count_components_for_variance(
        np.linalg.eigvalsh(correlations)[::-1], explained_variance
    )
    np.fill_diagonal(correlations, 0)
    max_abs_corr = dict(
        zip(
            non_constant.tolist(),
            np.abs(correlations).max(axis=1, initial=0).clip(0, 1).tolist(),
        )
    )
    return ScreeningResult(
        max_correlation=[
            max_abs_corr.get(i) if len(non_constant) > 1 else None
            for i in range(n_features)
        ],
        redundant=[i not in independent for i in range(n_features)],
        scores=scores,
        kept=[
            i in independent and row is not None and bool(should_keep(row))
            for i, row in enumerate(scores)
        ],
        n_components=n_components,
        correlations=_pairs(
            tiles_df, table.features, moments.n, moments.mean - origin, norms
        ),
    )


def _pairs(
    tiles_df: DataFrame,
    features: Sequence[str],
    n: float,
    means: np.ndarray,
    norms: np.ndarray,
) -> DataFrame:
    """Compute pairwise correlations from the tiles on the executors. Pairs with a constant feature get null."""
    tile_size = Tiling.of(len(features) + 1).size
    spark = tiles_df.sparkSession
    scales = np.where(norms > 0, norms, np.nan)

    def compute_correlations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        names = pa.array(features)
        for tile_row, tile_col, products in (
            tile for batch in batches for tile in zip(*batch.columns)
        ):
            row_idx, col_idx = np.divmod(np.arange(tile_size * tile_size), tile_size)
            a = tile_row.as_py() * tile_size + row_idx - 1
            b = tile_col.as_py() * tile_size + col_idx - 1
            is_pair = (0 <= a) & (a < b) & (b < len(features))
            a = a[is_pair]
            b = b[is_pair]
            sums = products.values.to_numpy()[is_pair]
            unclipped = (sums - n * means[a] * means[b]) / scales[a] / scales[b]
            correlations = pa.array(unclipped.clip(-1, 1), from_pandas=True)
            yield pa.record_batch(
                {
                    "feature_a": names.take(a),
                    "feature_b": names.take(b),
                    "correlation": correlations,
                }
            )

    repartitioned_df = tiles_df.select("first", "second", "products").repartition(
        spark.sparkContext.defaultParallelism
    )
    return repartitioned_df.mapInArrow(
        compute_correlations, "feature_a string, feature_b string, correlation double"
    )
