"""Repeat purchase prediction using logistic regression trained on a historical snapshot."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    lit,
    log,
    log1p,
    when,
)

from orderlake import scratch
from orderlake.sources.tables import read_table

# Round coefficients so that floating-point summation order does not affect them.
_COEFFICIENT_DECIMALS = 6


def predict_repeat_probabilities(
    silver: DataFrame, cutoff: date, horizon_days: int = 61
) -> DataFrame:
    """Return each existing customer's probability of ordering within the horizon, and the outcome.

    The model and its features use only orders dated before ``cutoff``. It is trained on a snapshot
    taken one horizon earlier, the latest whose labels are known by then. Older snapshots would not
    improve the ranking, and would introduce another season's base rate.
    """
    day = col("day")
    orders = silver.select(
        "customer_id", datediff("order_date", lit(cutoff)).alias("day")
    )
    is_training = col("as_of") < 0
    snapshots, metrics = scratch.materialize_with_metrics(
        _build_feature_snapshots(orders.filter(day < 0).distinct(), horizon_days),
        "snapshots",
        examples=count_if(is_training),
        buyers=count_if(is_training & (col("label") == 1)),
    )
    if 0 < metrics["buyers"] < metrics["examples"]:
        probability = _fit(snapshots.filter(is_training))
    else:
        probability = lit((metrics["buyers"] + 1) / (metrics["examples"] + 2))

    scored = snapshots.filter(~is_training).select(
        "customer_id", probability.alias("probability")
    )
    holdout_orders = orders.filter(day.between(0, horizon_days - 1))
    outcomes = holdout_orders.select(
        "customer_id", lit(True).alias("bought")
    ).distinct()
    return scored.join(outcomes, "customer_id", "left").fillna({"bought": False})


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 3, 1)
) -> DataFrame:
    """Predict which customers in silver will buy again in the two months from ``cutoff``."""
    return predict_repeat_probabilities(
        read_table(spark, data_dir, "silver_orders"), cutoff
    )


def _build_feature_snapshots(active_days: DataFrame, horizon_days: int) -> DataFrame:
    """Build each customer's ``features`` and ``label`` as of day 0 and one horizon earlier."""
    days_ago = col("as_of") - col("day")
    days_since_visit = when(days_ago > 0, days_ago)
    customers = (
        active_days.withColumn("as_of", explode(lit([0, -horizon_days])))
        .groupBy("customer_id", "as_of")
        .agg(
            F.min(days_since_visit).alias("recency"),
            F.max(days_since_visit).alias("tenure"),
            count(days_since_visit).alias("visits"),
            count_if(days_since_visit <= horizon_days).alias("recent_visits"),
            bool_or(days_ago.between(1 - horizon_days, 0))
            .cast("double")
            .alias("label"),
        )
        .filter(col("visits") > 0)
    )
    recency = col("recency")
    tenure = col("tenure")
    visits = col("visits")
    missed_visits = recency * (visits - 1) / (tenure - recency + horizon_days)
    features = array(
        log(recency),
        log(tenure),
        log(visits),
        log1p("recent_visits"),
        log1p(missed_visits),
        recency / tenure,
    )
    return customers.select("customer_id", "as_of", features.alias("features"), "label")


def _fit(examples: DataFrame) -> Column:
    """Train on the examples and return the model as an expression over ``features``."""
    training = examples.select(
        array_to_vector(col("features")).alias("features"), "label"
    )
    model = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-5).fit(training)
    terms = (
        round(float(weight), _COEFFICIENT_DECIMALS) * col("features")[index]
        for index, weight in enumerate(model.coefficients.toArray())
    )
    log_odds = sum(terms, lit(round(model.intercept, _COEFFICIENT_DECIMALS)))
    return 1 / (1 + exp(-log_odds))
