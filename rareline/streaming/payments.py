"""Stream jobs over arriving payment events.

Payments arrive in ``ingest_ts`` order. An event is one ``txn_id``: resent
copies count once, as the earliest-arriving copy, and events may arrive
however late (no watermark can bound what has been seen). Every job starts
from :func:`rareline.streaming.batches.first_arrivals`, a stateful
aggregation by ``txn_id``, so each micro-batch yields the events that are
new in it, exactly once; the job then lands its own output for the batch.

Each job object has ``transform`` (the streaming part), ``__call__`` (the
``foreachBatch`` handler) and ``view`` (its result table); ``run_*``
functions run a job over every file available in a landing folder.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rareline.functions.columns import normalized_text
from rareline.operators import features, models
from rareline.plans.ingest import PAYMENT_SCHEMA
from rareline.plans.payments import DRIFT_FEATURES, LARGE_TRANSFER, PAYMENT_FEATURES, PAYMENT_LABEL, model_drift
from rareline.streaming.batches import BATCH_COLUMN, BatchTable, file_stream, first_arrivals, new_in_batch, run_to_end

EVENT_KEY = "txn_id"
ARRIVAL = "ingest_ts"
PAYMENT_COLUMNS = [c.strip().split(" ")[0] for c in PAYMENT_SCHEMA.split(",")]


def payment_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    return file_stream(spark, landing, PAYMENT_SCHEMA, files_per_batch)


class _EventJob:
    """Shared streaming part: first arrival of every event, keeping only
    ``columns`` in the state."""

    columns: list[str] = PAYMENT_COLUMNS

    def transform(self, stream: DataFrame) -> DataFrame:
        return first_arrivals(stream, EVENT_KEY, self.columns, ARRIVAL)

    def run(self, spark: SparkSession, landing: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
        run_to_end(self.transform(payment_stream(spark, landing, files_per_batch)), self, checkpoint)
        return self.view(spark)


class EventIngest(_EventJob):
    """Appends each event once, as its first-arriving copy, to ``<out>/events``."""

    def __init__(self, out: str):
        self.events = BatchTable(f"{out}/events", PAYMENT_SCHEMA)

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        self.events.write(new_in_batch(changed, EVENT_KEY), batch_id)

    def view(self, spark: SparkSession) -> DataFrame:
        return self.events.first_per_key(spark, EVENT_KEY)


class HourlyFraud(_EventJob):
    """Per-step counts of events, frauds and amount; late events, however
    late, update their own step. Each batch lands the new events' sums per
    step; the view adds them up."""

    columns = [EVENT_KEY, ARRIVAL, "step", "amount", "is_fraud"]

    def __init__(self, out: str):
        self.partials = BatchTable(f"{out}/hourly", "step int, n_events bigint, n_fraud bigint, total_amount double")

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        sums = new_in_batch(changed, EVENT_KEY).groupBy("step").agg(
            F.count(F.lit(1)).alias("n_events"),
            F.count_if(F.col("is_fraud") == 1).alias("n_fraud"),
            F.sum("amount").alias("total_amount"),
        )
        self.partials.write(sums, batch_id)

    def view(self, spark: SparkSession) -> DataFrame:
        parts = self.partials.once_per_batch(spark, ["step"])
        return parts.groupBy("step").agg(
            F.sum("n_events").cast("long").alias("n_events"),
            F.sum("n_fraud").cast("long").alias("n_fraud"),
            F.sum("total_amount").alias("total_amount"),
        )


class AccountTotals(_EventJob):
    """Per paying account: events, amount sent, frauds and the largest step.

    Current totals are kept in ``<out>/account_totals``. Each batch lands what it
    adds to the accounts it changes, and the view adds that to the totals. Once
    such changes take as much room as the totals, they are merged into a new
    version of the table, so that the cost of a batch follows its own accounts.
    A restart resumes from the saved state."""

    columns = [EVENT_KEY, ARRIVAL, "name_orig", "step", "amount", "is_fraud"]

    def __init__(self, out: str):
        schema = "name_orig string, n_events bigint, total_amount double, n_fraud bigint, last_step int"
        self.changes, self.totals = BatchTable(f"{out}/account_changes", schema), BatchTable(f"{out}/account_totals", schema)

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        increments = new_in_batch(changed, EVENT_KEY).groupBy("name_orig").agg(
            F.count(F.lit(1)).alias("n_events"),
            F.sum("amount").alias("total_amount"),
            F.count_if(F.col("is_fraud") == 1).alias("n_fraud"),
            F.max("step").alias("last_step"),
        )
        self.changes.write(increments, batch_id)
        spark = changed.sparkSession
        version = self._version(spark)
        pending = self.changes.batches(spark, after=version)
        if pending and self.changes.size(spark, pending) >= self.totals.size(spark, [version]):
            self.totals.write(self.view(spark), batch_id)

    def _version(self, spark: SparkSession) -> int:
        """The last batch that the totals include."""
        return max(self.totals.batches(spark), default=-1)

    def view(self, spark: SparkSession) -> DataFrame:
        version = self._version(spark)
        totals = self.totals.once_per_batch(spark, ["name_orig"]).where(F.col(BATCH_COLUMN) == version)
        changes = self.changes.once_per_batch(spark, ["name_orig"]).where(F.col(BATCH_COLUMN) > version)
        return totals.unionByName(changes).groupBy("name_orig").agg(
            F.sum("n_events").cast("long").alias("n_events"),
            F.sum("total_amount").alias("total_amount"),
            F.sum("n_fraud").cast("long").alias("n_fraud"),
            F.max("last_step").cast("int").alias("last_step"),
        )


class LargeTransferAlerts(_EventJob):
    """One alert per TRANSFER event above the amount limit, stamped with the
    arrival time of its first copy; resent copies raise no second alert."""

    columns = [EVENT_KEY, ARRIVAL, "txn_type", "step", "name_orig", "name_dest", "amount"]

    def __init__(self, out: str, limit: float = LARGE_TRANSFER):
        self.limit = limit
        self.alerts = BatchTable(
            f"{out}/alerts", "txn_id bigint, step int, name_orig string, name_dest string, amount double, alert_ts timestamp_ntz"
        )

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        fresh = new_in_batch(changed, EVENT_KEY)
        due = fresh.where((normalized_text("txn_type") == "TRANSFER") & (F.col("amount") > F.lit(self.limit)))
        self.alerts.write(due.withColumnRenamed(ARRIVAL, "alert_ts"), batch_id)

    def view(self, spark: SparkSession) -> DataFrame:
        return self.alerts.first_per_key(spark, EVENT_KEY)


class EventScoring(_EventJob):
    """Scores each event once, from its first copy, with a fraud model
    loaded when the job starts."""

    columns = [EVENT_KEY, ARRIVAL, *PAYMENT_FEATURES]

    def __init__(self, out: str, model_path: str):
        self.model = LogisticRegressionModel.load(model_path)
        self.scores = BatchTable(f"{out}/scores", "txn_id bigint, probability double, prediction int")

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        vectors = features.fill_and_assemble(new_in_batch(changed, EVENT_KEY), PAYMENT_FEATURES)
        scored = models.score(self.model, vectors)
        self.scores.write(
            scored.select(EVENT_KEY, F.col("p_positive").alias("probability"), F.col("predicted").alias("prediction")), batch_id
        )

    def view(self, spark: SparkSession) -> DataFrame:
        return self.scores.first_per_key(spark, EVENT_KEY)


class ModelDrift(_EventJob):
    """Lands what the fraud model reads of each event; the view compares the
    events that arrived before and after a cut, with the baseline's model kept
    in ``<out>/model``. ``options`` go to ``model_drift``."""

    columns = [EVENT_KEY, ARRIVAL, "txn_type", *DRIFT_FEATURES, PAYMENT_LABEL]

    def __init__(self, out: str, **options):
        self.model_path, self.options = f"{out}/model", options
        fields = [f for f in StructType.fromDDL(PAYMENT_SCHEMA) if f.name in self.columns]
        self.events = BatchTable(f"{out}/events", StructType(fields))

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        self.events.write(new_in_batch(changed, EVENT_KEY), batch_id)

    def view(self, spark: SparkSession) -> DataFrame:
        return model_drift(self.events.first_per_key(spark, EVENT_KEY), self.model_path, **self.options)


def run_event_ingest(spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    return EventIngest(out).run(spark, landing, checkpoint, files_per_batch)


def run_hourly_fraud(spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    return HourlyFraud(out).run(spark, landing, checkpoint, files_per_batch)


def run_account_totals(spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    return AccountTotals(out).run(spark, landing, checkpoint, files_per_batch)


def run_large_transfer_alerts(spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    return LargeTransferAlerts(out).run(spark, landing, checkpoint, files_per_batch)


def run_event_scoring(spark: SparkSession, landing: str, out: str, checkpoint: str, model_path: str, files_per_batch: int | None = None) -> DataFrame:
    return EventScoring(out, model_path).run(spark, landing, checkpoint, files_per_batch)


def run_model_drift(
    spark: SparkSession, landing: str, out: str, checkpoint: str, files_per_batch: int | None = None, **options
) -> DataFrame:
    return ModelDrift(out, **options).run(spark, landing, checkpoint, files_per_batch)
