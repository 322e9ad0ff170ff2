"""Feature vector assembly: standardized numeric features, then one-hot encoded categories, then flags.

The statistics are computed with DataFrame aggregations, because MLlib's ``Imputer`` only approximates the
median and its ``StandardScaler`` uses the sample standard deviation. They are then embedded in built-in MLlib
stages, so a saved pipeline loads in any Spark application, without this library.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    lit,
    map_filter,
    map_keys,
    octet_length,
    sqrt,
    unwrap_udt,
    var_pop,
    when,
)
from pyspark.sql.types import ArrayType

from flatlens import schemas
from flatlens.frames import collect_bounded
from flatlens.functions.literals import constant_array
from flatlens.markets import (
    CATEGORICAL_FEATURES,
    FLAG_FEATURES,
    NUMERIC_FEATURES,
    Market,
    in_market,
)
from flatlens.operators.ordering import number_rows
from flatlens.operators.quantiles import quantiles
from flatlens.session import Threshold, checkpoint_to_shared_dir, run_concurrently

# A model stores its full vocabulary and never drops a category, so the size is checked before collecting it.
MAX_VOCABULARY_BYTES = Threshold("spark.flatlens.maxVocabularyBytes", 512 * 1024 * 1024)
_BYTES_PER_ENTRY = 64

SCALED_NAMES = (
    "z_area",
    "z_floor",
    "z_latitude",
    "z_longitude",
    "z_distance",
    "z_energy",
)

VECTOR_DESCRIPTION_SCHEMA = schemas.build_schema(
    market=schemas.TEXT,
    hash_id=schemas.LONG,
    vector_size=schemas.INT,
    **dict.fromkeys(SCALED_NAMES, schemas.DOUBLE),
    ones=ArrayType(schemas.INT),
)


def numeric_scaling(
    features: DataFrame, group_col: str = "market", *, exact: bool = True
) -> DataFrame:
    """Compute the median and the post-imputation mean and standard deviation per group and numeric feature.

    Nulls are imputed with the median. The imputed column is a mixture of the non-null values and a constant, so its
    moments follow from theirs without a second pass. A constant feature gets a ``spread`` of 1 and scales to exactly 0.
    """
    double_cols = [col(name).cast("double").alias(name) for name in NUMERIC_FEATURES]
    stats = quantiles(
        features.unpivot(group_col, double_cols, "feature", "value"),
        [group_col, "feature"],
        "value",
        {"fill_value": 0.5},
        count_if(isnull("value")).alias("null_rows"),
        (count("value") / count("*")).alias("share"),
        avg("value").alias("mean"),
        var_pop("value").alias("variance"),
        (F.min("value") < F.max("value")).alias("varies"),
        exact=exact,
    ).fillna({"fill_value": 0.0})
    non_null_ratio = col("share")
    delta = col("fill_value") - col("mean")
    variance = (
        non_null_ratio * col("variance")
        + non_null_ratio * (1 - non_null_ratio) * delta * delta
    )
    return stats.select(
        group_col,
        "feature",
        "null_rows",
        "fill_value",
        when(col("varies"), col("mean") + (1 - non_null_ratio) * delta)
        .otherwise(col("fill_value"))
        .alias("mean_value"),
        when(col("varies"), sqrt(variance)).otherwise(1.0).alias("spread"),
    )


def category_counts(features: DataFrame, group_col: str = "market") -> DataFrame:
    """Count the listings per group, categorical feature and non-null category."""
    unpivoted = features.unpivot(
        group_col, list(CATEGORICAL_FEATURES), "feature", "category"
    ).dropna(subset="category")
    return unpivoted.groupBy(group_col, "feature", "category").agg(
        count("*").alias("listings")
    )


def category_vocabulary(features: DataFrame) -> DataFrame:
    """Return :func:`category_counts` with each category's index in its market's feature vector."""
    feature_order = array_position(
        constant_array(CATEGORICAL_FEATURES, "string"), col("feature")
    )
    numbered = number_rows(
        category_counts(features),
        ["market"],
        [feature_order, "category"],
        "vector_index",
    )
    return numbered.withColumn(
        "vector_index", (col("vector_index") + (len(NUMERIC_FEATURES) - 1)).cast("int")
    )


@dataclass(frozen=True)
class Preprocessing:
    """Fitted stages that add the ``features`` vector, with the feature names and the training row count.

    ``support`` is an upper bound on the non-zero rows at each vector index: the listing count for a category,
    and the total row count otherwise.
    """

    stages: list[Transformer]
    names: list[str]
    support: list[int]
    rows: int

    def transform(self, features: DataFrame) -> DataFrame:
        return PipelineModel(self.stages).transform(features)

    def followed_by(self, regressor: Transformer) -> PipelineModel:
        return PipelineModel([*self.stages, regressor])


def fit_preprocessing(features: DataFrame, market: Market) -> Preprocessing | None:
    """Fit on the market's rows, or return ``None`` if there are none. Unseen categories encode as all zeros."""
    return fit_preprocessings(features, market, [lit(True)])[0]


def fit_preprocessings(
    features: DataFrame, market: Market, subsets: Sequence[Column]
) -> list[Preprocessing | None]:
    """Fit preprocessing on each of the possibly overlapping ``subsets``, sharing the passes over the data."""
    subset_ids = array_compact(
        array(*(when(subset, subset_id) for subset_id, subset in enumerate(subsets)))
    )
    rows = features.filter(in_market(market)).withColumn("subset", explode(subset_ids))
    scaling, categories = run_concurrently(
        rows.sparkSession,
        lambda: collect_bounded(
            numeric_scaling(rows, "subset"),
            len(subsets) * len(NUMERIC_FEATURES),
            "scalings",
        ),
        lambda: _collect_vocabulary(
            checkpoint_to_shared_dir(category_counts(rows, "subset"))
        ),
    )
    return [
        _build_preprocessing(
            market,
            *(
                [row for row in stats if row.subset == subset_id]
                for stats in (scaling, categories)
            ),
        )
        for subset_id in range(len(subsets))
    ]


def _collect_vocabulary(counts: DataFrame) -> list[Row]:
    size = (
        counts.agg(F.sum(octet_length("category") + _BYTES_PER_ENTRY)).first()[0] or 0
    )
    if size > MAX_VOCABULARY_BYTES.for_session_of(counts):
        raise ValueError(
            f"The categories take {size:,} bytes; raise {MAX_VOCABULARY_BYTES.setting} to fit them."
        )
    return counts.collect()


def _build_preprocessing(
    market: Market, scaling: list[Row], categories: list[Row]
) -> Preprocessing | None:
    if not scaling:
        return None

    categoricals = market.categoricals
    # A row becomes a bag of feature_category tokens, so one vocabulary lookup encodes all categoricals.
    categories.sort(key=lambda row: (categoricals.index(row.feature), row.category))
    vocabulary = [f"{row.feature}_{row.category}" for row in categories]
    tokens_sql = ", ".join(f"concat('{name}_', {name})" for name in categoricals)
    scaled_sql = ", ".join(map(_scaling_sql, scaling))
    input_cols = [
        *(f"{name}_scaled" for name in NUMERIC_FEATURES),
        "indicators",
        *FLAG_FEATURES,
    ]
    listing_counts = [row.listings for row in categories]
    row_count = sum(listing_counts) // len(categoricals)
    return Preprocessing(
        stages=[
            SQLTransformer(
                statement=f"SELECT *, {scaled_sql}, array({tokens_sql}) AS tokens FROM __THIS__"
            ),
            CountVectorizerModel.from_vocabulary(
                vocabulary, "tokens", "indicators", binary=True
            ),
            VectorAssembler(inputCols=input_cols, outputCol="features"),
        ],
        names=[*NUMERIC_FEATURES, *vocabulary, *FLAG_FEATURES],
        support=[row_count] * len(NUMERIC_FEATURES)
        + listing_counts
        + [row_count] * len(FLAG_FEATURES),
        rows=row_count,
    )


def get_vocabulary(pipeline: PipelineModel) -> list[str]:
    """Return the ``feature_category`` names of a fitted pipeline's one-hot indicators."""
    return next(
        stage for stage in pipeline.stages if isinstance(stage, CountVectorizerModel)
    ).vocabulary


def _scaling_sql(row: Row) -> str:
    imputed = f"coalesce(CAST({row.feature} AS double), {row.fill_value!r}D)"
    return (
        f"({imputed} - ({row.mean_value!r}D)) / {row.spread!r}D AS {row.feature}_scaled"
    )


def describe_vectors(encoded: DataFrame) -> DataFrame:
    """Unpack the ``features`` vector into its size, its scaled numeric values and the remaining indices set to 1.

    Only the stored entries are read, so the cost doesn't grow with the vocabulary. A dense vector stores them all.
    """
    entries = encoded.select(
        "market", "hash_id", inline(array(unwrap_udt("features")))
    ).selectExpr(
        "market",
        "hash_id",
        "coalesce(size, array_size(values)) AS vector_size",
        "map_from_arrays(coalesce(indices, sequence(0, array_size(values) - 1)), values) AS entries",
    )
    active_indicators = map_filter(
        "entries", lambda index, value: (index >= len(NUMERIC_FEATURES)) & (value == 1)
    )
    scaled = {
        name: expr(f"coalesce(entries[{i}], 0D)") for i, name in enumerate(SCALED_NAMES)
    }
    return entries.withColumns({**scaled, "ones": map_keys(active_indicators)}).drop(
        "entries"
    )
