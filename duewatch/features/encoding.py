"""Feature encoding: one-hot indicators for known categorical values, followed by the twelve numeric features."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import DataFrame

from duewatch.columns import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from duewatch.errors import InputError
from duewatch.features.values import unpivot_categorical_features
from duewatch.operators.ranking import ranked
from duewatch.sources.scratch import materialize

FEATURES_COL = "features"
MAX_INDICATORS = 100_000
_NUMERIC_FEATURE_NAMES = [f"num__{name}" for name in NUMERIC_FEATURES]


def _indicator_prefix(feature: str) -> str:
    return f"cat__{feature}_"


def _distinct_values(df: DataFrame) -> DataFrame:
    return unpivot_categorical_features(df).where("value IS NOT NULL").distinct()


def get_categorical_domains(master: DataFrame) -> DataFrame:
    """Return the distinct non-null values of each categorical feature, ranked in code-point order."""
    return ranked(_distinct_values(master), ["value"], groups=["feature"])


@dataclass(frozen=True)
class Vocabulary:
    """Materialized mapping from categorical ``feature`` and ``value`` to vector index (``slot``), of any size."""

    slots: DataFrame
    size: int

    @classmethod
    def fit(cls, train: DataFrame) -> "Vocabulary":
        """Index all training categories by feature, then in code-point order. No category is dropped."""
        ranked_df = ranked(
            _distinct_values(train),
            [f"array_position(array{CATEGORICAL_FEATURES}, feature)", "value"],
        )
        slots = materialize(
            ranked_df.selectExpr("feature", "value", "rank - 1 AS slot"), "vocabulary"
        )
        return cls(slots, slots.count())

    def slot_names(self) -> list[str]:
        categories = self.slots.orderBy("slot").collect()
        return [
            *(_indicator_prefix(feature) + value for feature, value, _ in categories),
            *_NUMERIC_FEATURE_NAMES,
        ]

    def with_entries(
        self, df: DataFrame, numeric_exprs: Sequence[str] = NUMERIC_FEATURES
    ) -> DataFrame:
        """Add sparse (slot, value) ``entries`` for the indicators and ``numeric_exprs``, omitting zeros and nulls."""
        joined_df = df
        for name in CATEGORICAL_FEATURES:
            slot_lookup = self.slots.where(f"feature = '{name}'").selectExpr(
                f"value AS {name}", f"slot AS slot_of_{name}"
            )
            joined_df = joined_df.join(slot_lookup, name, "left")
        pairs = [
            *((f"slot_of_{name}", 1) for name in CATEGORICAL_FEATURES),
            *enumerate(numeric_exprs, self.size),
        ]
        entries = ", ".join(
            f"struct({slot} AS slot, double({value}) AS value)" for slot, value in pairs
        )
        nonzero_expr = f"filter(array({entries}), entry -> entry.slot IS NOT NULL AND entry.value != 0) AS entries"
        return joined_df.selectExpr(*df.columns, nonzero_expr)

    def nonzero_entries(self, df: DataFrame, key_col: str) -> DataFrame:
        """Encode features in long format: one row per ``key_col`` and nonzero slot, including the slot name."""
        stack_rows = [f"'{name}', {name}, NULL, 1D" for name in CATEGORICAL_FEATURES]
        stack_rows += [
            f"'{name}', NULL, {slot}, double({name})"
            for slot, name in enumerate(NUMERIC_FEATURES, self.size)
        ]
        unpivoted_df = df.selectExpr(
            key_col,
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (feature, value, number, amount)",
        )
        joined_df = unpivoted_df.where("amount != 0").join(
            self.slots, ["feature", "value"], "left"
        )
        return joined_df.where("nvl(slot, number) IS NOT NULL").selectExpr(
            key_col,
            "nvl(slot, number) AS slot",
            "nvl(concat('cat__', feature, '_', value), concat('num__', feature)) AS feature",
            "amount AS value",
            f"{self.size + len(NUMERIC_FEATURES)} AS width",
        )


@dataclass(frozen=True)
class Encoder:
    """Encodes feature columns as vectors. Categories missing from ``indicators`` are encoded as all zeros."""

    indicators: Sequence[str]

    @classmethod
    def fit(cls, train: DataFrame, max_indicators: int = MAX_INDICATORS) -> "Encoder":
        """Fit indicators in ``Vocabulary`` order. Fail above ``max_indicators``, as they ship to every task."""
        categories = _distinct_values(train).take(max_indicators + 1)
        if len(categories) > max_indicators:
            raise InputError(
                f"The features take over {max_indicators:,} values. Raise max_indicators to fit them all."
            )
        categories.sort(
            key=lambda row: (CATEGORICAL_FEATURES.index(row.feature), row.value)
        )
        return cls(
            [_indicator_prefix(feature) + value for feature, value in categories]
        )

    @property
    def slot_names(self) -> list[str]:
        return [*self.indicators, *_NUMERIC_FEATURE_NAMES]

    @cached_property
    def _one_hot(self) -> CountVectorizerModel:
        return CountVectorizerModel.from_vocabulary(
            list(self.indicators), "present", "one_hot", binary=True
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the feature vector column. Numeric values left null because they have no baseline are encoded as 0."""
        indicators_sql = ", ".join(
            f"concat('{_indicator_prefix(name)}', {name})"
            for name in CATEGORICAL_FEATURES
        )
        numeric_cols = [f"number_{name}" for name in NUMERIC_FEATURES]
        prepared_df = df.selectExpr(
            "*",
            f"array({indicators_sql}) AS present",
            *(
                f"nvl({name}, 0) AS {alias}"
                for name, alias in zip(NUMERIC_FEATURES, numeric_cols)
            ),
        )
        input_cols = numeric_cols
        if self.indicators:
            prepared_df = self._one_hot.transform(prepared_df)
            input_cols = ["one_hot", *numeric_cols]
        return (
            VectorAssembler(inputCols=input_cols, outputCol=FEATURES_COL)
            .transform(prepared_df)
            .drop("present", *input_cols)
        )
