"""Pick delay and cycle time models, trained on completed orders to score newer ones.

Both use only features available at prediction time: order type and SLA target, branch, delivery
code, line count and hour of day. Categorical features are hashed, so the models have a fixed size
and unseen branches or types need no special handling. Training uses every completed order.
"""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockclock.functions.numbers import PERCENTILE_ACCURACY
from dockclock.functions.rules import DELAYED, sla_status
from dockclock.functions.times import timestamp_literal, seconds_between, utc_hour
from dockclock.operators.classification import ORDER_KEY
from dockclock.operators.keyed import aggregate
from dockclock.operators.targets import PICK
from dockclock.session import checkpoint_frame

logger = logging.getLogger(__name__)

_FEATURE_COLUMNS = ["promise", "branch", "delivery", "hour", "log_lines"]
_NUM_HASHED_FEATURES = 2**12
_MAX_ITERATIONS = 200
# L2 regularization strength, as a pseudo-count of orders shrinking each weight toward zero.
_PRIOR_ORDERS = 2.0
# Clip probabilities away from 0 and 1, where one wrong prediction would make the log loss infinite.
_MIN_PROBABILITY = 1e-4
# Cycle time correction features, in the order applied. Each maps to its shrinkage prior: the number
# of orders at which a feature value's correction gets half weight.
_FEATURE_PRIOR_ORDERS = {
    "promise": 0,
    "floor(2 * log_lines)": 10,
    "branch": 10,
    "hour": 20,
    "delivery": 20,
}


class Forecast(NamedTuple):
    """Predictions for orders after the cutoff, with the model's error and a constant baseline's.

    The errors are None if no outcome is known yet.
    """

    predictions: DataFrame
    training_orders: int
    model_error: float | None
    baseline_error: float | None


def _build_examples(
    evaluation: DataFrame,
    lines: DataFrame,
    start_column: str,
    end_column: str,
    label_expr: str,
) -> DataFrame:
    """Build and checkpoint the features and label of each order with a non-null start time."""
    line_counts = aggregate(
        lines, ["lbrnch AS branch_id", "lorder AS order_id"], "count(*) AS lines"
    )
    started_orders = evaluation.filter(f"{start_column} IS NOT NULL").join(
        line_counts, ORDER_KEY, "left"
    )
    return checkpoint_frame(
        started_orders.selectExpr(
            *ORDER_KEY,
            f"{start_column} AS start_ts",
            f"{end_column} AS end_ts",
            f"{label_expr} AS outcome",
            "concat_ws(' ', order_type, pick_sla_minutes) AS promise",
            "string(branch_id) AS branch",
            "coalesce(dlvrcd, '') AS delivery",
            f"string({utc_hour(start_column)}) AS hour",
            "ln(coalesce(lines, 1)) AS log_lines",
        )
    )


def _train_test_split(
    examples: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split into orders completed before the cutoff (train) and started at or after it (test)."""
    train_df = examples.filter(
        f"start_ts < {timestamp_literal(cutoff)} AND end_ts < {timestamp_literal(cutoff)}"
    )
    return train_df, examples.filter(f"start_ts >= {timestamp_literal(cutoff)}")


def _hash_features(df: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES,
        inputCols=_FEATURE_COLUMNS,
        outputCol="features",
    )
    return hasher.transform(df)


def _fit_risk_model(train_df: DataFrame, train_count: int) -> LogisticRegressionModel:
    """Fit a logistic regression for pick delay risk.

    Identical examples are grouped into one weighted row, so duplicates add no cost per iteration.
    """
    weighted_examples = aggregate(
        train_df, [*_FEATURE_COLUMNS, "double(outcome) AS label"], "count(*) AS weight"
    )
    model = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=_PRIOR_ORDERS / train_count,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=1e-4,
    ).fit(_hash_features(weighted_examples))
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        logger.warning(
            "the risk model had not converged after %d passes", _MAX_ITERATIONS
        )
    return model


def predict_pick_delay_risk(
    evaluation: DataFrame, lines: DataFrame, cutoff: datetime
) -> Forecast:
    """Predict each pick's delay probability as of its start. The error metric is mean log loss."""
    is_delayed = f"{sla_status(PICK.seconds, PICK.target)} = '{DELAYED}'"
    train_df, test_df = _train_test_split(
        _build_examples(evaluation, lines, PICK.start, PICK.end, is_delayed), cutoff
    )
    train_count, delay_rate = train_df.selectExpr(
        "count(*)", "coalesce(avg(double(outcome)), 0.5)"
    ).first()

    if 0 < delay_rate < 1 and train_count > 0:
        model = _fit_risk_model(train_df, train_count)
        scored = model.transform(_hash_features(test_df)).withColumn(
            "raw", vector_to_array("probability")[1]
        )
    else:
        scored = test_df.withColumn("raw", F.lit(delay_rate))

    def clip_probability(probability: str) -> str:
        return f"greatest({_MIN_PROBABILITY}D, least(1 - {_MIN_PROBABILITY}D, {probability}))"

    def log_loss(probability: str) -> str:
        return f"avg(-ln(if(was_delayed, {probability}, 1 - {probability})))"

    predictions = scored.selectExpr(
        *ORDER_KEY, "outcome AS was_delayed", f"{clip_probability('raw')} AS risk"
    )
    labelled = predictions.filter("was_delayed IS NOT NULL")
    errors = labelled.selectExpr(
        log_loss("risk"), log_loss(clip_probability(f"{delay_rate}D"))
    ).first()
    return Forecast(predictions, train_count, *errors)


def _median(values: Column) -> Column:
    return F.percentile_approx(values, 0.5, PERCENTILE_ACCURACY)


def _apply_median_correction(
    estimate: Column, train_df: DataFrame, feature: str, prior_orders: int
) -> Column:
    """Scale an estimate by the median outcome/estimate ratio per feature value, shrunk toward 1."""
    bucket = F.expr(f"pmod(xxhash64({feature}), {_NUM_HASHED_FEATURES})")
    median_ratio = _median(F.try_divide("outcome", estimate)).alias("ratio")
    bucket_stats = (
        train_df.groupBy(bucket)
        .agg(median_ratio, F.count("*"))
        .filter("ratio IS NOT NULL")
        .collect()
    )
    factor_entries = (
        f"{bucket_id}L, {1 + (max(ratio, 0) - 1) * order_count / (order_count + prior_orders)}D"
        for bucket_id, ratio, order_count in bucket_stats
    )
    return estimate * F.coalesce(
        F.expr(f"map({', '.join(['-1L, 1D', *factor_entries])})")[bucket], F.lit(1)
    )


def predict_cycle_time(
    evaluation: DataFrame, lines: DataFrame, cutoff: datetime
) -> Forecast:
    """Predict the seconds from creation to shipping. The error metric is mean absolute error.

    The global median is scaled by one median ratio per feature. Medians keep the absolute error low
    and are robust to bad timestamps, so no outliers have to be dropped. Orders shipped before their
    creation time are excluded only from the error metrics.
    """
    cycle_seconds = seconds_between("order_created_ts", "ship_ts")
    train_df, test_df = _train_test_split(
        _build_examples(
            evaluation, lines, "order_created_ts", "ship_ts", cycle_seconds
        ),
        cutoff,
    )
    median_expr = F.coalesce(_median(F.col("outcome")), F.lit(0))
    train_count, global_median = train_df.select(F.count("*"), median_expr).first()
    estimate = F.lit(float(max(global_median, 1)))
    for feature, prior_orders in _FEATURE_PRIOR_ORDERS.items():
        estimate = _apply_median_correction(estimate, train_df, feature, prior_orders)

    predictions = test_df.select(
        *ORDER_KEY,
        F.col("outcome").alias("actual_seconds"),
        estimate.alias("predicted_seconds"),
    )
    errors = predictions.filter("actual_seconds >= 0").selectExpr(
        "avg(abs(actual_seconds - predicted_seconds))",
        f"avg(abs(actual_seconds - ({global_median})))",
    )
    return Forecast(predictions, train_count, *errors.first())
