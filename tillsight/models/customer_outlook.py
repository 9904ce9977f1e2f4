"""Customer churn and spend prediction, evaluated on a holdout of the last six months.

The models are trained on earlier snapshots of the same customers, whose labels were already known at the cutoff:
one from six months before the cutoff, and one from the same season a year earlier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.numbers import floor_at_zero, line_revenue, money_total, ratio
from tillsight.models.regression import fit_and_predict
from tillsight.operators.joins import inner_join_dimensions, with_summary
from tillsight.operators.ranking import with_running_totals
from tillsight.sources.scratch import materialize
from tillsight.sources.warehouse import StoredModel

HOLDOUT_DAYS = 180
TRAINING_SNAPSHOTS = (HOLDOUT_DAYS, 365)
LOOKBACK_DAYS = (90, 365)


def with_cutoff(df: DataFrame) -> DataFrame:
    """Add ``cutoff``, the last date available for training. All later rows form the holdout."""
    return with_summary(
        df, df.agg(F.date_sub(F.max("date_key"), HOLDOUT_DAYS).alias("cutoff"))
    )


def build_customer_snapshots(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Build customer features and six-month outcomes as of the cutoff (``days_back`` 0) and earlier snapshot dates."""
    daily_spend = purchases.groupBy("customer_key", "date_key").agg(
        money_total(line_revenue()).alias("spend")
    )
    daily_spend = with_cutoff(
        materialize(inner_join_dimensions(daily_spend, customers))
    )
    age_days = F.datediff("cutoff", "date_key") - F.col("days_back")
    in_history = age_days >= 0
    in_label_window = age_days.between(-HOLDOUT_DAYS, -1)
    snapshots = (
        daily_spend.withColumn("days_back", F.explode(F.lit([0, *TRAINING_SNAPSHOTS])))
        .groupBy("customer_key", "days_back")
        .agg(
            F.min(F.when(in_history, age_days)).alias("recency"),
            F.max(age_days).alias("tenure"),
            F.count_if(in_history).alias("visits"),
            *(
                F.count_if(age_days.between(0, lookback - 1)).alias(
                    f"visits_{lookback}d"
                )
                for lookback in LOOKBACK_DAYS
            ),
            money_total(F.when(in_history, F.col("spend"))).alias("past_spend"),
            F.count_if(in_label_window).alias("later_visits"),
            money_total(F.when(in_label_window, F.col("spend"))).alias("actual_spend"),
        )
    )
    return materialize(snapshots.filter(F.col("visits") > 0))


def _predict_at_cutoff(
    snapshots: DataFrame, label: Column, family: str, model_store: StoredModel
) -> DataFrame:
    """Train on the earlier snapshots and return the cutoff snapshot with a ``prediction`` column."""
    count_cols = [
        "recency",
        "tenure",
        "visits",
        *(f"visits_{lookback}d" for lookback in LOOKBACK_DAYS),
    ]
    active_days = F.col("tenure") - F.col("recency") + 30
    features = {
        **{f"log_{name}": F.log1p(name) for name in count_cols},
        "log_visits_missed": F.log1p(
            F.col("recency") * (F.col("visits") - 1) / active_days
        ),
        "came_once": (F.col("visits") == 1).cast("double"),
    }
    features_df = snapshots.withColumns(features)
    train_df = features_df.filter(F.col("days_back") > 0).withColumn(
        "label", label.cast("double")
    )
    return fit_and_predict(
        train_df,
        features_df.filter(F.col("days_back") == 0),
        list(features),
        family,
        model_store,
    )


def predict_churn(snapshots: DataFrame, model_store: StoredModel) -> DataFrame:
    """Return each customer's probability of not purchasing in the holdout period, along with the actual outcome."""
    churned = F.col("later_visits") == 0
    return _predict_at_cutoff(snapshots, churned, "binomial", model_store).select(
        "customer_key",
        "recency",
        churned.alias("churned"),
        F.coalesce("prediction", F.lit(0.5)).alias("churn_probability"),
    )


def predict_spend(snapshots: DataFrame, model_store: StoredModel) -> DataFrame:
    """Predict each customer's spend in the holdout period as expected visits times average spend per visit."""
    spend_per_visit = floor_at_zero(ratio("past_spend", "visits"))
    return _predict_at_cutoff(
        snapshots, F.col("later_visits"), "poisson", model_store
    ).select(
        "customer_key",
        "past_spend",
        "actual_spend",
        (F.coalesce("prediction", "visits") * spend_per_visit).alias("predicted_spend"),
    )


def area_under_roc(predictions: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Return one row with the exact ROC AUC: the probability that a positive outscores a negative (ties count half)."""
    score_counts = predictions.groupBy(score_col).agg(
        F.count_if(F.col(label_col)).alias("positives"),
        F.count_if(~F.col(label_col)).alias("negatives"),
    )
    cumulative = with_running_totals(
        score_counts, [], [score_col], {"negatives_through": F.col("negatives")}
    )
    u_statistic = F.sum(
        F.col("positives") * (F.col("negatives_through") - F.col("negatives") / 2)
    )
    return cumulative.agg(
        ratio(
            u_statistic, F.sum("positives").cast("double") * F.sum("negatives")
        ).alias("area_under_roc")
    )
