"""Storage for each market's model and accuracy metrics."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flatlens import schemas
from flatlens.frames import collect_bounded, empty_frame, union_all
from flatlens.markets import MARKETS, MARKETS_BY_NAME, Market
from flatlens.model.terms import TermModel
from flatlens.operators.scoring import PriceModel
from flatlens.session import Threshold
from flatlens.sources.files import Location
from flatlens.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

MAX_MODEL_TERMS = Threshold("spark.flatlens.maxModelTerms", 100_000)
METRICS_FILE = "accuracy.json"


@dataclass(frozen=True)
class ModelStore:
    """Stores fitted pipelines. Saving a model atomically makes it the active version; earlier versions stay on disk."""

    spark: SparkSession
    root: str

    def save(self, market: Market, model: PipelineModel) -> None:
        self._folder(market).commit(model.save)

    def load(self, market: Market) -> PipelineModel | None:
        versions = self._folder(market).current()
        return PipelineModel.load(versions[-1].path) if versions else None

    def _folder(self, market: Market) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/{market.name}")


def load_models(
    spark: SparkSession, path: str, markets: Sequence[Market] = MARKETS
) -> dict[Market, PriceModel]:
    """Load the active models from a :class:`ModelStore` or a Parquet table of model terms.

    A market without a model is logged and skipped; its listings are still shown, without predictions.
    """
    location = Location(spark, path)
    if not location.exists():
        models = {}
    elif MARKETS_BY_NAME.keys() & location.children():
        models = {market: ModelStore(spark, path).load(market) for market in markets}
    else:
        terms_df = spark.read.schema(schemas.MODEL_TERMS).parquet(path)
        terms = collect_bounded(
            terms_df, MAX_MODEL_TERMS.for_session_of(terms_df), "model terms"
        )
        terms_by_market = {
            market: [term for term in terms if term.market == market.name]
            for market in markets
        }
        models = {
            market: TermModel.from_terms(rows)
            for market, rows in terms_by_market.items()
            if rows
        }

    for market in markets:
        if models.get(market) is None:
            log.warning(
                "There is no %s model in %s; its predictions will be null.",
                market.name,
                path,
            )
    return {market: model for market, model in models.items() if model is not None}


@dataclass(frozen=True)
class MetricsStore:
    """Stores accuracy metrics as one JSON object per market."""

    spark: SparkSession
    root: str

    def save(self, market: Market, metrics: Mapping[str, object]) -> None:
        metrics_json = json.dumps(
            {name: metrics[name] for name in schemas.METRICS.names if name in metrics}
        )
        self._folder(market).commit(
            lambda path: Location(self.spark, f"{path}/{METRICS_FILE}").create(
                metrics_json
            )
        )

    def load(self, markets: Sequence[Market] = MARKETS) -> DataFrame:
        """Return one row for each market that has a metrics file. Missing metrics default to 0."""

        def read_metrics(market: Market) -> DataFrame:
            files = [
                f"{version.path}/{METRICS_FILE}"
                for version in self._folder(market).current()
            ]
            df = (
                self.spark.read.json(files, schemas.METRICS)
                if files
                else empty_frame(self.spark, schemas.METRICS)
            )
            return df.select(lit(market.name).alias("market"), "*")

        return union_all(map(read_metrics, markets)).fillna(0)

    def _folder(self, market: Market) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/{market.name}")
