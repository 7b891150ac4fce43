"""Ridge regression with predictions computed as a native column expression."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, isnotnull, lit

from skygauge.functions.columns import sum_of
from skygauge.session import cached

_REG_PARAM = 0.001
# Round the weights to remove floating-point noise from the order in which task results are summed.
_WEIGHT_DECIMALS = 6


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature column. Null features are treated as zero."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(cls, df: DataFrame, features: Iterable[str], label: Column) -> Self:
        """Fit the model by solving the normal equations, avoiding iterative passes over the data.

        Rows with a null label are dropped. If no rows remain or all labels are equal, returns a
        constant model.
        """
        feature_names = list(features)
        inputs = array(*map(_zero_if_null, feature_names)).alias("inputs")
        examples = df.select(inputs, label.cast("double").alias("label"))
        with cached(examples.filter(isnotnull("label"))) as examples:
            min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
            if min_label == max_label:
                return cls(min_label or 0.0, {})
            train_df = examples.select(
                array_to_vector("inputs").alias("features"), "label"
            )
            model = LinearRegression(solver="normal", regParam=_REG_PARAM).fit(train_df)
        weights = model.coefficients.toArray().round(_WEIGHT_DECIMALS).tolist()
        return cls(
            round(model.intercept, _WEIGHT_DECIMALS), dict(zip(feature_names, weights))
        )

    def prediction(self) -> Column:
        terms = (_zero_if_null(name) * weight for name, weight in self.weights.items())
        return sum_of([lit(self.intercept), *terms])


def _zero_if_null(feature: str) -> Column:
    return coalesce(feature, lit(0.0))
