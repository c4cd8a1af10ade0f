"""Stream job over arriving claims loads: fraud scores with a fitted model.

The model is a saved ``PipelineModel`` (category codes, filling and the
vector assembler, then logistic regression), fitted beforehand on labelled
training claims and loaded when the job starts, so every load is encoded
with the same codes. Each policy is scored once.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareline.operators import features, models
from rareline.operators.models import fit_logistic
from rareline.streaming.batches import BatchTable, file_stream, first_arrivals, new_in_batch, run_to_end

KEY = "policy_number"


def fit_scoring_model(train: DataFrame, categorical: list[str], numeric: list[str], path: str) -> PipelineModel:
    """Fits encoder and logistic regression on labelled ``train`` rows
    (``label`` 1.0/0.0) and saves the pipeline to ``path``."""
    encoder = features.fit_encoder(train, categorical, numeric)
    lr = fit_logistic(encoder.transform(train))
    model = PipelineModel(stages=[*encoder.stages, lr])
    model.write().save(path)
    return model


class ClaimScoring:
    """Scores each newly arrived policy once into ``<out>/scores``."""

    def __init__(self, out: str, model_path: str):
        self.model = PipelineModel.load(model_path)
        self.scores = BatchTable(f"{out}/scores", "policy_number bigint, p_fraud double, prediction int")

    def transform(self, stream: DataFrame) -> DataFrame:
        """Per policy its first arrival (copies of a claim are exact)."""
        return first_arrivals(stream, KEY, [c for c in stream.columns if c != KEY])

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        fresh = new_in_batch(changed, KEY)
        scored = models.score(self.model.stages[-1], PipelineModel(stages=self.model.stages[:-1]).transform(fresh))
        self.scores.write(
            scored.select(KEY, F.col("p_positive").alias("p_fraud"), F.col("predicted").alias("prediction")), batch_id
        )

    def view(self, spark: SparkSession) -> DataFrame:
        return self.scores.first_per_key(spark, KEY)


def run_claim_scoring(spark: SparkSession, landing: str, schema, out: str, checkpoint: str, model_path: str) -> DataFrame:
    job = ClaimScoring(out, model_path)
    run_to_end(job.transform(file_stream(spark, landing, schema)), job, checkpoint)
    return job.view(spark)

