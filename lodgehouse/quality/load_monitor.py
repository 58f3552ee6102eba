"""Anomaly detection for loads whose values are on an unusual scale, such as prices in cents.

Individually, such values cast successfully and pass every test, so only a comparison with earlier
loads detects them. A flagged load is a candidate for ``plans.repairs.withdraw_load``.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgehouse.entities import Entity
from lodgehouse.functions.columns import is_usable_price
from lodgehouse.operators.frames import union_with_labels
from lodgehouse.plans import models


def detect_anomalous_loads(
    raw_dfs: Mapping[Entity, DataFrame],
    ratio_threshold: float = 2.0,
    z_threshold: float = 4.0,
    baseline_loads: int = 28,
) -> DataFrame:
    """Return the loads and double columns whose geometric mean deviates from that of earlier loads.

    The mean must rise or fall by a factor above ``ratio_threshold``, and by more than
    ``z_threshold`` standard errors. The first avoids flagging large loads for negligible shifts,
    and the second avoids flagging small loads for sampling noise. Only finite, positive values are
    included. The window runs over one row per load and column.
    """

    def unpivot_double_columns(raw_df: DataFrame, entity: Entity) -> DataFrame:
        double_cols = [
            name for name, data_type in entity.fields.items() if data_type == "double"
        ]
        return models.cast_raw(raw_df, entity).unpivot(
            "ingested_at", double_cols, "column_name", "value"
        )

    group_cols = ["entity", "column_name"]
    values_df = union_with_labels(
        {e.name: unpivot_double_columns(df, e) for e, df in raw_dfs.items()}, "entity"
    )
    log_values_df = values_df.filter(is_usable_price("value")).withColumn(
        "log", F.log("value")
    )
    load_stats_df = log_values_df.groupBy(*group_cols, "ingested_at").agg(
        F.expr("count(*) AS measured_rows"),
        F.expr("sum(log) AS total"),
        F.expr("sum(log * log) AS squares"),
    )

    baseline_window = (
        Window.partitionBy(*group_cols)
        .orderBy("ingested_at")
        .rowsBetween(-baseline_loads, -1)
    )
    baseline_count = F.sum("measured_rows").over(baseline_window)
    baseline_mean = F.sum("total").over(baseline_window) / baseline_count
    variance = F.greatest(
        F.sum("squares").over(baseline_window) / baseline_count - baseline_mean**2,
        F.lit(0.0),
    )
    comparison_df = load_stats_df.withColumns(
        {
            "usual": baseline_mean,
            "shift": F.col("total") / F.col("measured_rows") - baseline_mean,
            "error": F.sqrt(
                variance / F.col("measured_rows") + variance / baseline_count
            ),
        }
    )
    tolerance = F.greatest(
        F.lit(math.log(ratio_threshold)), z_threshold * F.col("error")
    )
    return comparison_df.filter(F.abs("shift") > tolerance).selectExpr(
        "entity",
        "ingested_at",
        "column_name",
        "measured_rows",
        "exp(usual + shift) AS typical_value",
        "exp(usual) AS usual_value",
    )
