"""Feature preparation for quotes: planned orders specified only by route, category, payment type and totals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from duewatch.columns import (
    CATEGORICAL_FEATURES,
    DISTANCE,
    FEATURES,
    NUMERIC_FEATURES,
    ROUTE,
)
from duewatch.features.baselines import fill_nulls
from duewatch.features.lookups import Lookups, with_route_distance
from duewatch.functions.expressions import alias_columns
from duewatch.functions.numbers import finite_or_null

_QUOTE_NUMERIC_FEATURES = (
    DISTANCE,
    "total_price",
    "total_freight",
    "payment_installments",
)


def complete_quote_features(quotes: DataFrame, lookups: Lookups) -> DataFrame:
    """Build all sixteen features for each quote.

    Missing values are imputed from the baselines, except that a missing distance is first looked up by the
    imputed route. Each quote is treated as a single line item paid in full: its averages equal its totals,
    and its payment value is price plus freight.
    """
    numeric_columns = {
        name: (
            finite_or_null(name) if name in _QUOTE_NUMERIC_FEATURES else "double(NULL)"
        )
        for name in NUMERIC_FEATURES
    }
    provided_features = quotes.select(
        "quote_id", *CATEGORICAL_FEATURES, *alias_columns(**numeric_columns)
    )
    with_route = fill_nulls(
        provided_features, {name: lookups.baselines[name] for name in ROUTE}
    )
    with_distance = with_route_distance(with_route, lookups.routes).withColumn(
        DISTANCE, coalesce(DISTANCE, "route_distance")
    )
    derived_features = {
        "avg_price": "total_price",
        "avg_freight": "total_freight",
        "payment_value": "total_price + total_freight",
        "payment_installments": "if(payment_installments < 0, 0, payment_installments)",
    }
    return fill_nulls(with_distance, lookups.baselines).selectExpr(
        "quote_id",
        *(f"{derived_features.get(name, name)} AS {name}" for name in FEATURES),
    )
