"""Jobs that train, save and apply the request failure model."""

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, lit

from stationflow.operators import failure_risk
from stationflow.operators.notes import get_failed_tasks
from stationflow.runtime import materialize
from stationflow.sources.workspace import Workspace


def train_failure_model(
    workspace: Workspace, ledger: DataFrame, notes: DataFrame
) -> DataFrame:
    """Fit and save the model, and return every ledger task with `failed`, `held_out` and its `risk`.

    The model is written to a new folder and becomes the current version only after the save completes.
    """
    labeled_tasks = materialize(
        failure_risk.label_tasks(ledger, get_failed_tasks(notes))
    )
    model = failure_risk.fit_failure_model(labeled_tasks)
    model_name = f"model-{uuid.uuid4().hex}"
    model.save(f"{workspace.failure_model.root}/{model_name}")
    workspace.failure_model.overwrite(
        workspace.spark.range(0, 1, numPartitions=1).select(
            lit(model_name).alias("name")
        )
    )
    return failure_risk.predict_risk(labeled_tasks, model)


def score_requests(workspace: Workspace, requests: DataFrame) -> DataFrame:
    """Score planned requests with the saved model, adding a failure `risk` column."""
    model_name = workspace.failure_model.require().first()["name"]
    model = PipelineModel.load(f"{workspace.failure_model.root}/{model_name}")
    items = requests.select(col("send_order").alias("task_id"), inline("batch_items"))
    predictions = failure_risk.predict_risk(
        failure_risk.build_request_features(items), model
    )
    return requests.join(
        predictions.withColumnRenamed("task_id", "send_order"), "send_order"
    )
