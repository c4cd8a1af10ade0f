"""Jobs that follow payment accounts through their history and links.

As in ``plans.payments``, an event is one ``txn_id``, read from its
earliest-arriving copy, and transaction types are read trimmed and upper-cased.
Accounts are compared exactly as text. ``step`` is the hour of the event; events
of the same step have no known order, so earlier and later mean another step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rareline.functions.columns import ratio
from rareline.operators.graph import components
from rareline.operators.history import earlier_totals, next_within
from rareline.operators.joins import right_join_on_pairs
from rareline.plans.payments import EVENTS_CTE, payment_events, with_type
from rareline.sources.storage import landed, materialize


def reputation_features(events: DataFrame) -> DataFrame:
    """What was known about payer and receiver of each event before its step.

    ``events`` has one row per ``txn_id``. Sums per account and step are made
    first and the events look theirs up, so the events of a busy account are
    never gathered; events without a receiver are spread and match nothing."""
    count, amount = F.count(F.lit(1)), F.sum("amount")
    sent = earlier_totals(events, ["name_orig"], "step", {"sender_events": count, "sender_amount": amount})
    frauds = F.count_if(F.col("is_fraud") == 1)
    totals = {"receiver_events": count, "receiver_amount": amount, "receiver_frauds": frauds}
    received = earlier_totals(events, ["name_dest"], "step", totals)
    met = events.dropna(subset=["name_orig", "name_dest"]).groupBy("name_orig", "name_dest").agg(F.min("step").alias("first_step"))

    out = right_join_on_pairs(sent, events, [("name_orig", "name_orig"), ("step", "step")])
    out = right_join_on_pairs(received, out, [("name_dest", "name_dest"), ("step", "step")])
    out = right_join_on_pairs(met, out, [("name_orig", "name_orig"), ("name_dest", "name_dest")])
    return out.select(
        "txn_id", "sender_events", "sender_amount", "receiver_events", "receiver_amount", "receiver_frauds",
        ratio("receiver_frauds", "receiver_events").alias("receiver_fraud_rate"),
        (F.col("first_step") == F.col("step")).cast("int").alias("first_contact"),
        "is_fraud",
    )


def payment_reputation_features(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Gives every event the history of its payer and receiver up to its step,
    as features that leak nothing from later events: number and amount of the
    events each took part in, the receiver's frauds and fraud rate, and whether
    the two meet for the first time. Receiver features are null without a
    receiver. The features are landed in ``out_dir``."""
    events = payment_events(spark, folder, ["name_orig", "name_dest", "step", "amount", "is_fraud"])
    return landed(reputation_features(events.drop("ingest_ts")), "payment_reputation_features", out_dir)


PAYMENT_REPUTATION_FEATURES_SQL = f"""
WITH {EVENTS_CTE}, s AS (
  SELECT txn_id, count(*) OVER w AS n, coalesce(sum(amount) OVER w, 0) AS a FROM events
  WINDOW w AS (PARTITION BY name_orig ORDER BY step RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), r AS (
  SELECT txn_id, count(*) OVER w AS n, coalesce(sum(amount) OVER w, 0) AS a,
         coalesce(sum((is_fraud = 1)::INT) OVER w, 0) AS f,
         (min(step) OVER (PARTITION BY name_orig, name_dest) = step)::INTEGER AS first_contact
  FROM events WHERE name_dest IS NOT NULL
  WINDOW w AS (PARTITION BY name_dest ORDER BY step RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT e.txn_id, s.n::BIGINT AS sender_events, s.a::DOUBLE AS sender_amount, r.n::BIGINT AS receiver_events,
       r.a::DOUBLE AS receiver_amount, r.f::BIGINT AS receiver_frauds,
       CASE WHEN r.n > 0 THEN r.f::DOUBLE / r.n END AS receiver_fraud_rate, r.first_contact, e.is_fraud
FROM events e JOIN s USING (txn_id) LEFT JOIN r USING (txn_id)
"""


def _transfers(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    events = with_type(payment_events(spark, folder, ["txn_type", "name_dest", *columns]))
    return events.where((F.col("txn_type") == "TRANSFER") & F.col("name_dest").isNotNull())


def transfer_account_rings(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Groups accounts that transfers connect, over any number of hops: the
    ring's smallest account name, its accounts, transfers, amount and frauds.
    Each linked account is landed with its ring in ``out_dir``.

    Transfers are summed per payer before they meet the rings, so a busy payer
    is one row."""
    links = materialize(_transfers(spark, folder, ["name_orig", "amount", "is_fraud"]), "transfers")
    per_payer = links.groupBy("name_orig").agg(
        F.count(F.lit(1)).alias("n_transfers"),
        F.sum("amount").alias("total_amount"),
        F.count_if(F.col("is_fraud") == 1).alias("n_fraud"),
    )
    named = components(links.select(F.col("name_orig").alias("a"), F.col("name_dest").alias("b")))
    linked = links.select(F.explode(F.array("name_orig", "name_dest")).alias("account")).distinct()
    # Accounts that only transfer to themselves have no link to another.
    rings = linked.join(named.withColumnRenamed("node", "account"), "account", "left")
    rings = landed(rings.select("account", F.coalesce("root", "account").alias("ring_id")), "transfer_account_rings", out_dir)
    members = rings.join(per_payer.withColumnRenamed("name_orig", "account"), "account", "left")
    return members.groupBy("ring_id").agg(
        F.count(F.lit(1)).alias("n_accounts"),
        F.sum("n_transfers").alias("n_transfers"),
        F.sum("total_amount").alias("total_amount"),
        F.sum("n_fraud").alias("n_fraud"),
    )


TRANSFER_ACCOUNT_RINGS_SQL = f"""
WITH RECURSIVE {EVENTS_CTE}, t AS (
  SELECT name_orig, name_dest, amount, is_fraud FROM events
  WHERE upper(trim(txn_type)) = 'TRANSFER' AND name_dest IS NOT NULL
), l AS (
  SELECT name_orig AS a, name_dest AS b FROM t UNION SELECT name_dest, name_orig FROM t
), reached AS (
  SELECT a AS account, a AS other FROM l UNION SELECT r.account, l.b FROM reached r JOIN l ON l.a = r.other
), ring AS (
  SELECT account, min(other) AS ring_id FROM reached GROUP BY 1
), sizes AS (
  SELECT ring_id, count(*)::BIGINT AS n_accounts FROM ring GROUP BY 1
)
SELECT ring_id, n_accounts, count(*)::BIGINT AS n_transfers, sum(amount)::DOUBLE AS total_amount,
       count(*) FILTER (WHERE is_fraud = 1)::BIGINT AS n_fraud
FROM t JOIN ring ON ring.account = t.name_orig JOIN sizes USING (ring_id) GROUP BY 1, 2
"""


def cashout_chains(transfers: DataFrame, cashouts: DataFrame, hours: int = 24) -> DataFrame:
    """Pairs each transfer with the first cash-out that its receiver makes 1 to
    ``hours`` steps later (ties by smaller ``txn_id``); others are left out."""
    transfers = transfers.withColumnRenamed("name_dest", "account")
    cashouts = cashouts.select(F.col("name_orig").alias("account"), "step", "txn_id", "amount", "is_fraud")
    following = next_within(transfers, cashouts, "account", "step", hours, ["txn_id"])
    either = (F.col("is_fraud") == 1) | (F.col("next.is_fraud") == 1)
    return transfers.join(following, ["account", "step"]).select(
        F.col("txn_id").alias("transfer_id"),
        F.col("next.txn_id").alias("cashout_id"),
        F.col("name_orig").alias("sender"),
        "account",
        (F.col("next.step") - F.col("step")).cast("int").alias("hours_between"),
        F.col("amount").alias("transfer_amount"),
        F.col("next.amount").alias("cashout_amount"),
        F.when(either, 1).otherwise(0).alias("is_fraud"),
    )


def transfer_cashout_chains(spark: SparkSession, folder: str, hours: int = 24) -> DataFrame:
    """Transfers whose receiver cashes out within a day, the usual way to empty
    a stolen account, each with the first such cash-out."""
    columns = ["txn_type", "name_orig", "name_dest", "step", "amount", "is_fraud"]
    events = with_type(payment_events(spark, folder, columns)).where(F.col("txn_type").isin("TRANSFER", "CASH_OUT"))
    events = materialize(events.drop("ingest_ts"), "transfers-and-cashouts")
    transfers = events.where("txn_type = 'TRANSFER' and name_dest is not null")
    return cashout_chains(transfers, events.where("txn_type = 'CASH_OUT'"), hours)


TRANSFER_CASHOUT_CHAINS_SQL = f"""
WITH {EVENTS_CTE}, t AS (
  SELECT * FROM events WHERE upper(trim(txn_type)) = 'TRANSFER'
), c AS (
  SELECT * FROM events WHERE upper(trim(txn_type)) = 'CASH_OUT'
)
SELECT t.txn_id AS transfer_id, c.txn_id AS cashout_id, t.name_orig AS sender, t.name_dest AS account,
       (c.step - t.step)::INTEGER AS hours_between, t.amount AS transfer_amount, c.amount AS cashout_amount,
       CASE WHEN t.is_fraud = 1 OR c.is_fraud = 1 THEN 1 ELSE 0 END AS is_fraud
FROM t JOIN c ON c.name_orig = t.name_dest AND c.step - t.step BETWEEN 1 AND 24
QUALIFY row_number() OVER (PARTITION BY t.txn_id ORDER BY c.step, c.txn_id) = 1
"""


def money_trail(events: DataFrame) -> DataFrame:
    """Follows stolen money until it rests: ``account, hops, received_amount,
    resting_amount``.

    ``events`` has ``step``, ``name_orig``, ``name_dest``, ``amount`` above 0 and
    ``is_fraud``. A fraud brings its amount to the receiver. What reaches an
    account is passed on by all its later other events, in proportion to their
    amounts, and rests if there are none. Each round moves all money by one hop,
    summed per account and step; steps rise along the way, so rounds end."""
    paid = events.where("is_fraud != 1 or is_fraud is null").groupBy("name_orig", "step", "name_dest")
    paid = materialize(paid.agg(F.sum("amount").alias("amount")), "payments-made")
    spent = paid.groupBy(F.col("name_orig").alias("account"), "step").agg(F.sum("amount").alias("spent"))
    spent = materialize(spent, "spent-by-step")
    arrived = events.where("is_fraud = 1").groupBy(F.col("name_dest").alias("account"), "step")
    arrived = arrived.agg(F.sum("amount").alias("money"))
    account, rounds = Window.partitionBy("account"), []
    while True:
        arrived = materialize(arrived, "stolen-money")
        if rounds and arrived.isEmpty():
            break
        # Each account's arrivals and payments on one time line, a row a step.
        known = spent.join(arrived.select("account").distinct(), "account", "left_semi")
        line = arrived.withColumn("spent", F.lit(None).cast("double")).unionByName(known.withColumn("money", F.lit(None).cast("double")))
        line = line.groupBy("account", "step").agg(F.sum("money").alias("money"), F.sum("spent").alias("spent"))
        later = account.orderBy(F.col("step").desc()).rowsBetween(Window.unboundedPreceding, -1)
        line = line.withColumn("later", F.sum("spent").over(later))
        earlier = account.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
        line = materialize(line.withColumn("share", F.sum(F.col("money") / F.col("later")).over(earlier)), "time-lines")
        rests = F.when(F.col("later").isNull(), F.col("money"))
        rounds.append(line.where("money is not null").select("account", F.lit(len(rounds)).alias("hops"), "money", rests.alias("rests")))
        shares = line.where("spent is not null and share is not null").select(F.col("account").alias("name_orig"), "step", "share")
        moved = paid.join(shares, ["name_orig", "step"]).groupBy(F.col("name_dest").alias("account"), "step")
        arrived = moved.agg(F.sum(F.col("amount") * F.col("share")).alias("money"))
    return reduce(DataFrame.unionByName, rounds).groupBy("account").agg(
        F.min("hops").alias("hops"),
        F.sum("money").alias("received_amount"),
        F.coalesce(F.sum("rests"), F.lit(0.0)).alias("resting_amount"),
    )


def stolen_money_trail(spark: SparkSession, folder: str) -> DataFrame:
    """Shows every account that stolen money reaches, over any number of hops,
    how much of it arrives there and how much comes to rest, to be frozen.
    Events whose amount is not a finite number above 0 are left out; all events
    without a receiver share one account, null."""
    events = payment_events(spark, folder, ["step", "name_orig", "name_dest", "amount", "is_fraud"])
    return money_trail(events.where((F.col("amount") > 0) & (F.col("amount") < float("inf"))))


STOLEN_MONEY_TRAIL_SQL = f"""
WITH RECURSIVE {EVENTS_CTE}, e AS (
  SELECT * FROM events WHERE isfinite(amount) AND amount > 0
), p AS (
  SELECT name_orig, step, name_dest, amount FROM e WHERE is_fraud != 1
), arrived AS (
  SELECT name_dest AS account, step, sum(amount) AS money, 0 AS hops FROM e WHERE is_fraud = 1 GROUP BY 1, 2
  UNION ALL
  SELECT p.name_dest, p.step, sum(a.money * p.amount / (SELECT sum(q.amount) FROM p q WHERE q.name_orig = a.account AND q.step > a.step)),
         a.hops + 1
  FROM arrived a JOIN p ON p.name_orig = a.account AND p.step > a.step GROUP BY 1, 2, 4
)
SELECT account, min(hops)::INTEGER AS hops, sum(money)::DOUBLE AS received_amount,
       coalesce(sum(money) FILTER (WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.name_orig = account AND p.step > arrived.step)), 0)::DOUBLE
         AS resting_amount
FROM arrived GROUP BY 1
"""
