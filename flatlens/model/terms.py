"""Additive models that are published as a table of weighted terms."""

from __future__ import annotations

import hashlib
import math
import operator
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, coalesce, col, concat_ws, expr, lit

from flatlens.frames import with_expensive_column
from flatlens.functions.literals import look_up_text
from flatlens.markets import CATEGORICAL_FEATURES, FLAG_FEATURES, NUMERIC_FEATURES

INTERCEPT = "intercept"


@dataclass(frozen=True)
class TermModel:
    """An additive ensemble of decision stumps that predicts ln(1 + price).

    A term adds its weight if its feature equals its category or exceeds its threshold. The model compiles
    to a column expression, so scoring needs neither a join nor a shuffle.
    """

    intercept: float
    features: tuple[str, ...]
    category_weights: dict[str, dict[str, float]] = field(default_factory=dict)
    threshold_weights: dict[str, dict[float, float]] = field(default_factory=dict)

    @classmethod
    def from_terms(cls, terms: Iterable[Row]) -> TermModel:
        """Build the model of one market from rows of ``feature``, ``category``, ``threshold`` and ``weight``."""
        terms = sorted(
            terms,
            key=lambda term: (term.feature, term.category or "", term.threshold or 0.0),
        )
        model = cls(
            intercept=math.fsum(
                term.weight for term in terms if term.feature == INTERCEPT
            ),
            features=tuple(
                dict.fromkeys(
                    term.feature for term in terms if term.feature != INTERCEPT
                )
            ),
        )
        for term in terms:
            if term.category is not None and term.feature in CATEGORICAL_FEATURES:
                model.category_weights.setdefault(term.feature, {})[
                    term.category
                ] = term.weight
            elif (
                term.threshold is not None
                and term.feature in NUMERIC_FEATURES + FLAG_FEATURES
            ):
                model.threshold_weights.setdefault(term.feature, {})[
                    term.threshold
                ] = term.weight
        return model

    @property
    def uid(self) -> str:
        """An identifier analogous to an MLlib model's ``uid``. It changes whenever a term changes."""
        return "TermModel_" + hashlib.sha256(repr(self).encode()).hexdigest()[:16]

    def transform(self, features: DataFrame) -> DataFrame:
        """Add the ``prediction`` column."""
        prediction = reduce(
            operator.add, map(self._effect, self.features), lit(self.intercept)
        )
        return with_expensive_column(features, "prediction", prediction)

    def effects(self) -> Column:
        """Return an array with the total weight of the matching terms for each of the model's ``features``."""
        return array(*map(self._effect, self.features)).cast("array<double>")

    def has_term(self, feature: Column, category: Column) -> Column:
        """Return whether the model has a weight for this value of a categorical feature."""
        term_keys = {
            f"{name}={value}": True
            for name, weights in self.category_weights.items()
            for value in weights
        }
        return look_up_text(
            term_keys, concat_ws("=", feature, category), "boolean"
        ).isNotNull()

    def _effect(self, feature: str) -> Column:
        if weights := self.category_weights.get(feature):
            return coalesce(look_up_text(weights, col(feature), "double"), lit(0.0))
        if weights := self.threshold_weights.get(feature):
            # Thresholds are in ascending order, so the highest one that a value exceeds gives its cumulative weight.
            cumulative_weights = zip(weights, accumulate(weights.values()))
            clauses = [
                f"WHEN {feature} > {threshold!r}D THEN {total!r}D"
                for threshold, total in cumulative_weights
            ]
            return expr(f"CASE {' '.join(reversed(clauses))} ELSE 0D END")
        return lit(0.0)


EMPTY_TERM_MODEL = TermModel(intercept=0.0, features=())
