"""Prediction explanations based on feature ablation against baseline values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from duewatch.columns import FEATURES, PROBABILITY
from duewatch.features.baselines import Baselines
from duewatch.functions.expressions import alias_columns
from duewatch.models.classifiers import DelayModel

_NO_RESET = "nothing"


def _build_ablation_variants(
    features: DataFrame, key: str, baselines: Baselines
) -> DataFrame:
    """Return each original row plus one variant per non-baseline feature, with that feature ``reset`` to baseline."""
    with_baselines = features.withColumns(
        {f"typical_{name}": lit(baselines[name]) for name in FEATURES}
    )
    non_baseline_sql = ", ".join(
        f"if({name} <=> typical_{name}, NULL, '{name}')" for name in FEATURES
    )
    return with_baselines.selectExpr(
        "*",
        f"explode(array_compact(array('{_NO_RESET}', {non_baseline_sql}))) AS reset",
    ).selectExpr(
        key,
        "reset",
        *(
            f"if(reset = '{name}', typical_{name}, {name}) AS {name}"
            for name in FEATURES
        ),
    )


def top_feature_effects(
    features: DataFrame,
    key: str,
    model: DelayModel,
    baselines: Baselines,
    top_n: int = 3,
) -> DataFrame:
    """Return the ``top_n`` effects by magnitude for each fully imputed row, breaking ties by feature name.

    A feature's effect is the row's probability minus its probability with that feature at its baseline, so
    it is positive when the value raises the risk. Features already at their baseline are not rescored.
    """
    # Each row is scored up to 17 times. An explicit partition count stops AQE from coalescing partitions by size.
    repartitioned = features.repartition(
        int(features.sparkSession.conf.get("spark.sql.shuffle.partitions")), key
    )
    scores = (
        model.score(_build_ablation_variants(repartitioned, key, baselines))
        .groupBy(key)
        .agg(
            *alias_columns(
                after_reset=f"map_from_entries(collect_list((reset, {PROBABILITY})))"
            )
        )
        .selectExpr("*", f"after_reset['{_NO_RESET}'] AS {PROBABILITY}")
    )
    names_sql = ", ".join(f"'{name}'" for name in FEATURES)
    effect_sql = f"nvl({PROBABILITY} - after_reset[name], 0)"
    effects_sql = f"transform(array({names_sql}), name -> (-abs({effect_sql}) AS weakness, name AS feature, {effect_sql} AS effect))"
    top_effects_sql = (
        f"posexplode(slice(sort_array({effects_sql}), 1, {top_n})) AS (place, found)"
    )
    return scores.selectExpr(key, PROBABILITY, top_effects_sql).selectExpr(
        key, "place + 1 AS rank", "found.feature", "found.effect", PROBABILITY
    )
