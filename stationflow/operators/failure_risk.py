"""Predict which service requests are likely to fail, using only their size and aggregation period."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, left, lit, log1p

from stationflow.functions.requests import SERVICE_ROW_LIMIT
from stationflow.functions.times import day_count
from stationflow.operators.ledger import compute_task_totals

# Task ids are random hex strings, so these prefixes hold out about a quarter of the tasks.
HOLDOUT_PREFIXES = ("0", "1", "2", "3")

FEATURES = (
    "share_of_limit",
    "log_rows",
    "log_item_rows",
    "log_items",
    "log_days",
    "log_period",
)
REGULARIZATION = 0.001

# One synthetic failure and one success with this weight keep the fit defined when the ledger has only one class.
PRIOR_WEIGHT = 0.001

DECIMALS = 6


def build_request_features(ledger: DataFrame) -> DataFrame:
    """Compute the `FEATURES` of each `task_id` from its distinct ledger rows. Also works for planned batches."""

    def log_scale(size: Column | str) -> Column:
        return log1p(greatest(size, lit(0)))

    # Clip the ratio so one outlier cannot distort the fit; far above the service limit, more rows make no difference.
    share_of_limit = expr(f"least(greatest(est_rows, 0) / {SERVICE_ROW_LIMIT}, 2)")
    sizes = (
        "est_rows",
        "item_rows",
        "n_items",
        day_count("from_date", "to_date"),
        "agg_period",
    )
    features = dict(zip(FEATURES, [share_of_limit, *map(log_scale, sizes)]))
    return (
        compute_task_totals(ledger).withColumns(features).select("task_id", *FEATURES)
    )


def label_tasks(ledger: DataFrame, failed_tasks: DataFrame) -> DataFrame:
    """Return each ledger task's features with `failed` and `held_out` flags. `failed_tasks` must be distinct."""
    labels = failed_tasks.selectExpr("task AS task_id", "true AS failed")
    return (
        build_request_features(ledger)
        .join(labels, "task_id", "left")
        .fillna({"failed": False})
        .withColumn("held_out", left("task_id", lit(1)).isin(*HOLDOUT_PREFIXES))
    )


def fit_failure_model(tasks: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the output of `label_tasks`, excluding the holdout set."""
    train_df = tasks.filter("NOT held_out").selectExpr(
        *FEATURES, "double(failed) AS label", "1D AS weight"
    )
    prior_df = tasks.sparkSession.range(0, 2, numPartitions=1).selectExpr(
        *[f"0D AS {name}" for name in FEATURES],
        "double(id) AS label",
        f"{PRIOR_WEIGHT}D AS weight",
    )
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(weightCol="weight", regParam=REGULARIZATION),
    ]
    return Pipeline(stages=stages).fit(train_df.union(prior_df))


def predict_risk(features_df: DataFrame, model: PipelineModel) -> DataFrame:
    """Replace the `FEATURES` columns with `risk`, the predicted probability of failure."""
    risk = F.round(vector_to_array(col("probability"))[1], DECIMALS).alias("risk")
    return model.transform(features_df).select(
        *features_df.drop(*FEATURES).columns, risk
    )
