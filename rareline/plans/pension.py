"""Jobs over the pension holders and their payroll rows: the holder-payroll
join, the death label, data checks, profiles and class-balanced samples.

The *joined table* keeps every payroll row (copies included) and attaches the
holder with the same ``hsid_pensiones_cliente``; null keys never match.
Columns both tables carry (``colonia``, ``carga_dt``) take the holder's
values. ``death`` is 0 where the payroll death marker ``muerto`` is null and
1 for any other value (empty text and 'N' too).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareline.functions.columns import completed_years, equality_flag, presence_flag, ratio
from rareline.operators import dedup, joins, pipelines, prepare, profile, sampling
from rareline.sources.tables import CLIENTS, PAYROLL, load_table

HOLDER_KEY = "hsid_pensiones_cliente"
PAYROLL_KEY = "ssid_datos_nomina"
# Key pairs that tie a payroll row to its holder: (holder column, payroll column).
KEY_PAIRS = [
    ("hsid_pensiones_cliente", "hsid_pensiones_cliente"),
    ("poliza", "poliza_id"),
    ("nucleo", "nucleo_id"),
    ("regimen_seg_social", "regimen_seg_social_id"),
]
# Named groups of key pairs: how payroll rows ("payroll") or call-centre
# records ("voice") relate to holders; "all" uses every pair.
KEY_RELATIONS = {
    "payroll": KEY_PAIRS,
    "voice": [("cliente_id", "numero_cliente_id")],
    "all": KEY_PAIRS + [("cliente_id", "numero_cliente_id")],
}
HOLDER_NAME = "nombre_titular"
INSURED_NAME = "nombre_asegurado"
DEATH_MARKER = "muerto"
FLAG = "holder_eq_insured"
LABEL = "death"
# Personal data and identifiers removed before modelling (names in any case).
PERSONAL_DATA_DENYLIST = [
    "calle", "celular", "cuenta", "curp", "cve_tarjeta", "ssid_datos_nomina",
    "ssid_pensiones_cliente", "numero_oferta", "rfc", "email", "hash_cd", "usr_mod",
    "num_exterior", "nombre", "nombre_2", "apellido_materno", "apellido_paterno",
    "telefono", "direccion", "numero_seguro_social",
]
# What the death model learns from, besides the holder's age.
LEAVE_FEATURES = [
    "regimen_seg_social", "estatus_ind", "nucleo", "pension_mensual", "num_beneficiarios", "monto_pago",
]
AGE_REFERENCE_DATE = dt.date(2025, 7, 1)
N_SAMPLES = 4

CLIENT_COLUMNS = [
    "hsid_pensiones_cliente", "ssid_pensiones_cliente", "cliente_id", "poliza", "nucleo",
    "regimen_seg_social", "nombre_titular", "nombre", "apellido_paterno", "apellido_materno",
    "curp", "rfc", "email", "telefono", "calle", "num_exterior", "colonia", "localidad",
    "id_pais", "fecha_nacimiento", "fecha_inicio_derecho", "estatus_ind", "pension_mensual",
    "num_beneficiarios", "observaciones", "carga_dt",
]
PAYROLL_COLUMNS = [
    "ssid_datos_nomina", "hsid_pensiones_cliente", "numero_cliente_id", "poliza_id", "nucleo_id",
    "regimen_seg_social_id", "nombre_asegurado", "cuenta", "cve_tarjeta", "numero_seguro_social",
    "monto_pago", "fecha_movimiento", "muerto", "fecha_baja", "colonia", "comentario", "carga_dt",
]


def clients(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, CLIENTS)


def payroll(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, PAYROLL)


def join_holders(holders: DataFrame, rows: DataFrame, all_keys: bool = False) -> DataFrame:
    """The joined table: every payroll row plus its holder on the holder key
    (or on all four key pairs with ``all_keys``); shared non-key columns
    take the holder's values."""
    return join_by_relation(holders, rows, "payroll", all_pairs=all_keys)


def join_by_relation(holders: DataFrame, rows: DataFrame, relation: str = "payroll", all_pairs: bool = False) -> DataFrame:
    """Attaches holders to records through a named relation's key pairs:
    on its first pair by default (honouring both names), or on all of its
    pairs. Every record is kept; no column name repeats."""
    if relation not in KEY_RELATIONS:
        raise ValueError(f"unknown relation {relation!r}; choose from {sorted(KEY_RELATIONS)}")
    pairs = KEY_RELATIONS[relation] if all_pairs else KEY_RELATIONS[relation][:1]
    same_named = [lc for lc, rc in pairs if lc == rc]
    return joins.right_join_on_pairs(holders, joins.drop_overlap(holders, rows, same_named), pairs)


def joined_table(spark: SparkSession, folder: str, all_keys: bool = False) -> DataFrame:
    return join_holders(clients(spark, folder), payroll(spark, folder), all_keys)


def with_flag_and_label(joined: DataFrame, drop_marker: bool = True) -> DataFrame:
    """Adds ``holder_eq_insured`` and ``death``; drops the marker by default."""
    flagged = prepare.with_equality_flag(joined, HOLDER_NAME, INSURED_NAME, FLAG)
    return prepare.with_presence_label(flagged, DEATH_MARKER, LABEL, drop_source=drop_marker)


def training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Joined table without personal data, with flag and death label."""
    joined = prepare.drop_columns(joined_table(spark, folder), PERSONAL_DATA_DENYLIST)
    return with_flag_and_label(joined)


def labelled_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Joined rows with payroll key, holder key and death label, for sampling
    and class counts. Only the columns needed are read."""
    holders = clients(spark, folder).select(HOLDER_KEY)
    rows = payroll(spark, folder).select(PAYROLL_KEY, HOLDER_KEY, DEATH_MARKER)
    joined = join_holders(holders, rows)
    return joined.withColumn(LABEL, presence_flag(DEATH_MARKER)).drop(DEATH_MARKER)


# --------------------------------------------------------------------------
# SQL statements of the joined table
# --------------------------------------------------------------------------

_PAYROLL_ONLY = [c for c in PAYROLL_COLUMNS if c not in CLIENT_COLUMNS]
_JOINED_SELECT = ", ".join(
    ["p.hsid_pensiones_cliente"]
    + [f"c.{c}" for c in CLIENT_COLUMNS if c != HOLDER_KEY]
    + [f"p.{c}" for c in _PAYROLL_ONLY]
)
JOINED_CTE = f"""joined AS (
  SELECT {_JOINED_SELECT}
  FROM pension_payroll p LEFT JOIN pension_clients c ON c.hsid_pensiones_cliente = p.hsid_pensiones_cliente
)"""
_FLAG_SQL = "CASE WHEN nombre_titular = nombre_asegurado THEN 1 ELSE 0 END"
_DEATH_SQL = "CASE WHEN muerto IS NULL THEN 0 ELSE 1 END"


def uniform_sql(seed_sql: str, key: str) -> str:
    return f"(('0x' || substr(md5({seed_sql} || ':' || {key}::varchar), 1, 8))::bigint::double / 4294967296)"


# --------------------------------------------------------------------------
# Joins, flag and label
# --------------------------------------------------------------------------


def client_payroll_right_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every payroll row with its holder attached on the holder key."""
    return joined_table(spark, folder)


CLIENT_PAYROLL_RIGHT_JOIN_SQL = f"WITH {JOINED_CTE} SELECT * FROM joined"


def client_payroll_all_keys_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every payroll row with its holder attached only where holder key,
    policy, family group and regime all agree; both names of each pair kept."""
    return joined_table(spark, folder, all_keys=True)


_ALL_KEYS_SELECT = ", ".join(
    ["p.hsid_pensiones_cliente"]
    + [f"c.{c}" for c in CLIENT_COLUMNS if c != HOLDER_KEY]
    + [f"p.{c}" for c in _PAYROLL_ONLY]
)
CLIENT_PAYROLL_ALL_KEYS_JOIN_SQL = f"""
SELECT {_ALL_KEYS_SELECT}
FROM pension_payroll p LEFT JOIN pension_clients c
  ON c.hsid_pensiones_cliente = p.hsid_pensiones_cliente AND c.poliza = p.poliza_id
 AND c.nucleo = p.nucleo_id AND c.regimen_seg_social = p.regimen_seg_social_id
"""


def holder_insured_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Per joined row: 1 when the holder's name equals the insured person's
    name exactly, else 0 (a null side or no holder gives 0)."""
    holders = clients(spark, folder).select(HOLDER_KEY, HOLDER_NAME)
    rows = payroll(spark, folder).select(PAYROLL_KEY, HOLDER_KEY, INSURED_NAME)
    joined = join_holders(holders, rows)
    return joined.select(PAYROLL_KEY, equality_flag(HOLDER_NAME, INSURED_NAME).alias(FLAG))


HOLDER_INSURED_FLAG_SQL = f"WITH {JOINED_CTE} SELECT ssid_datos_nomina, {_FLAG_SQL} AS holder_eq_insured FROM joined"


def death_label(spark: SparkSession, folder: str) -> DataFrame:
    """Per payroll row: the death label from the marker (null -> 0, any value -> 1)."""
    return payroll(spark, folder).select(PAYROLL_KEY, presence_flag(DEATH_MARKER).alias(LABEL))


DEATH_LABEL_SQL = f"SELECT ssid_datos_nomina, {_DEATH_SQL} AS death FROM pension_payroll"


def pension_mismatch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Joined rows whose holder and insured names differ (flag 0, so null
    names and rows without a holder are listed), with keys, names as stored,
    the flag and the death label."""
    holders = clients(spark, folder).select(HOLDER_KEY, HOLDER_NAME)
    rows = payroll(spark, folder).select(
        PAYROLL_KEY, HOLDER_KEY, "poliza_id", "nucleo_id", "regimen_seg_social_id", INSURED_NAME, DEATH_MARKER
    )
    labelled = with_flag_and_label(join_holders(holders, rows))
    return labelled.where(F.col(FLAG) == 0).select(
        PAYROLL_KEY, HOLDER_KEY, "poliza_id", "nucleo_id", "regimen_seg_social_id", HOLDER_NAME, INSURED_NAME, FLAG, LABEL
    )


PENSION_MISMATCH_AUDIT_SQL = f"""
WITH {JOINED_CTE}
SELECT ssid_datos_nomina, hsid_pensiones_cliente, poliza_id, nucleo_id, regimen_seg_social_id,
       nombre_titular, nombre_asegurado, {_FLAG_SQL} AS holder_eq_insured, {_DEATH_SQL} AS death
FROM joined WHERE {_FLAG_SQL} = 0
"""


def joined_table_checks(spark: SparkSession, folder: str) -> DataFrame:
    """One row of join checks: joined rows, rows with a marker, rows without
    a holder, rows whose names agree, and payroll rows (equal to joined rows)."""
    holders = clients(spark, folder).select(HOLDER_KEY, HOLDER_NAME, F.lit(True).alias("_matched"))
    rows = payroll(spark, folder).select(HOLDER_KEY, INSURED_NAME, DEATH_MARKER)
    n_payroll = payroll(spark, folder).count()
    joined = join_holders(holders, rows)
    return joined.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(DEATH_MARKER).alias("n_marker"),
        F.count_if(F.col("_matched").isNull()).alias("n_no_client"),
        F.count_if(F.col(HOLDER_NAME) == F.col(INSURED_NAME)).alias("n_same_name"),
        F.lit(n_payroll).cast("long").alias("n_payroll"),
    )


JOINED_TABLE_CHECKS_SQL = f"""
WITH j AS (
  SELECT p.muerto, c.hsid_pensiones_cliente AS matched, c.nombre_titular, p.nombre_asegurado
  FROM pension_payroll p LEFT JOIN pension_clients c ON c.hsid_pensiones_cliente = p.hsid_pensiones_cliente
)
SELECT count(*)::BIGINT AS n_rows, count(muerto)::BIGINT AS n_marker,
       count(*) FILTER (WHERE matched IS NULL)::BIGINT AS n_no_client,
       count(*) FILTER (WHERE nombre_titular = nombre_asegurado)::BIGINT AS n_same_name,
       (SELECT count(*) FROM pension_payroll)::BIGINT AS n_payroll
FROM j
"""


def payroll_orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct payroll row ids that cannot be attached to a holder, with the
    reason: 'null_key' or 'no_client'."""
    rows = payroll(spark, folder).select(PAYROLL_KEY, HOLDER_KEY)
    orphans = joins.unmatched(rows, clients(spark, folder), HOLDER_KEY)
    reason = F.when(F.col(HOLDER_KEY).isNull(), "null_key").otherwise("no_client")
    return orphans.select(PAYROLL_KEY, HOLDER_KEY, reason.alias("reason")).distinct()


PAYROLL_ORPHAN_ROWS_SQL = """
SELECT DISTINCT p.ssid_datos_nomina, p.hsid_pensiones_cliente,
       CASE WHEN p.hsid_pensiones_cliente IS NULL THEN 'null_key' ELSE 'no_client' END AS reason
FROM pension_payroll p
WHERE p.hsid_pensiones_cliente IS NULL
   OR NOT EXISTS (SELECT 1 FROM pension_clients c WHERE c.hsid_pensiones_cliente = p.hsid_pensiones_cliente)
"""


def payroll_duplicate_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Payroll row ids stored more than once, with their number of rows."""
    return dedup.copies_per_key(payroll(spark, folder).select(PAYROLL_KEY), PAYROLL_KEY)


PAYROLL_DUPLICATE_LOADS_SQL = """
SELECT ssid_datos_nomina, count(*)::BIGINT AS n_copies FROM pension_payroll GROUP BY 1 HAVING count(*) > 1
"""


def payroll_late_loads(spark: SparkSession, folder: str, max_delay_days: int = 30) -> DataFrame:
    """Per load month ('yyyy-MM' of the load time): rows, and rows loaded
    more than 30 days after their movement day."""
    rows = payroll(spark, folder)
    delay = F.datediff(F.to_date("carga_dt"), F.col("fecha_movimiento"))
    return rows.groupBy(F.date_format("carga_dt", "yyyy-MM").alias("load_month")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(delay > max_delay_days).alias("n_late")
    )


PAYROLL_LATE_LOADS_SQL = """
SELECT strftime(carga_dt, '%Y-%m') AS load_month, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE date_diff('day', fecha_movimiento, carga_dt::DATE) > 30)::BIGINT AS n_late
FROM pension_payroll GROUP BY 1
"""


def unmarked_payroll_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Payroll rows with no death marker (null only; empty text is a marker)."""
    return prepare.filter_nulls(payroll(spark, folder), DEATH_MARKER, is_null=True)


UNMARKED_PAYROLL_ROWS_SQL = "SELECT * FROM pension_payroll WHERE muerto IS NULL"


def client_key_lookup(spark: SparkSession, folder: str, key: str = "0000000001") -> DataFrame:
    """Every holder whose client number equals ``key`` exactly as text,
    answered as a parameterized SQL query on the registered table."""
    from rareline.sources.sql import sql_over

    return sql_over(
        spark,
        "SELECT * FROM pension_clients WHERE cliente_id = :key",
        {"key": key},
        pension_clients=clients(spark, folder),
    )


CLIENT_KEY_LOOKUP_SQL = "SELECT * FROM pension_clients WHERE cliente_id = '0000000001'"


def missing_value_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Holders with numeric null/NaN as 0 and text null as 'NONE'; dates,
    timestamps and empty text unchanged."""
    return prepare.fill_missing(clients(spark, folder), 0, "NONE")


def _fill_sql() -> str:
    numeric = {"hsid_pensiones_cliente", "ssid_pensiones_cliente", "nucleo", "id_pais", "pension_mensual", "num_beneficiarios"}
    temporal = {"fecha_nacimiento", "fecha_inicio_derecho", "carga_dt"}
    parts = []
    for c in CLIENT_COLUMNS:
        if c == "pension_mensual":
            parts.append(f"CASE WHEN isnan({c}) THEN 0.0 ELSE coalesce({c}, 0.0) END AS {c}")
        elif c in numeric:
            parts.append(f"coalesce({c}, 0) AS {c}")
        elif c in temporal:
            parts.append(c)
        else:
            parts.append(f"coalesce({c}, 'NONE') AS {c}")
    return "SELECT " + ", ".join(parts) + " FROM pension_clients"


MISSING_VALUE_FILL_SQL = _fill_sql()


def personal_data_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Holders without the personal-data denylist columns, others in order."""
    return prepare.drop_columns(clients(spark, folder), PERSONAL_DATA_DENYLIST)


PERSONAL_DATA_DROP_SQL = "SELECT " + ", ".join(
    c for c in CLIENT_COLUMNS if c not in PERSONAL_DATA_DENYLIST
) + " FROM pension_clients"


# --------------------------------------------------------------------------
# Rates, counts, weights
# --------------------------------------------------------------------------


def pension_death_rate_by_regime(spark: SparkSession, folder: str) -> DataFrame:
    """Payroll rows, deaths and death rate per social-security regime."""
    rows = payroll(spark, folder).select("regimen_seg_social_id", presence_flag(DEATH_MARKER).alias(LABEL))
    out = rows.groupBy("regimen_seg_social_id").agg(F.count(F.lit(1)).alias("n_rows"), F.sum(LABEL).cast("long").alias("n_death"))
    return out.select("regimen_seg_social_id", "n_rows", "n_death", ratio("n_death", "n_rows").alias("death_rate"))


PENSION_DEATH_RATE_BY_REGIME_SQL = f"""
SELECT regimen_seg_social_id, count(*)::BIGINT AS n_rows, sum({_DEATH_SQL})::BIGINT AS n_death,
       sum({_DEATH_SQL})::DOUBLE / count(*) AS death_rate
FROM pension_payroll GROUP BY 1
"""


def pension_death_rate_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """Joined rows and deaths per ten-year band of the holder's completed age
    on 2025-07-01; rows without a holder or birth date form band null."""
    holders = clients(spark, folder).select(HOLDER_KEY, "fecha_nacimiento")
    rows = payroll(spark, folder).select(HOLDER_KEY, DEATH_MARKER)
    joined = join_holders(holders, rows).withColumn(LABEL, presence_flag(DEATH_MARKER))
    age = completed_years("fecha_nacimiento", AGE_REFERENCE_DATE)
    band = (F.floor(age / 10) * 10).cast("int")
    out = joined.groupBy(band.alias("age_band")).agg(F.count(F.lit(1)).alias("n_rows"), F.sum(LABEL).cast("long").alias("n_death"))
    return out.select("age_band", "n_rows", "n_death", ratio("n_death", "n_rows").alias("death_rate"))


PENSION_DEATH_RATE_BY_AGE_BAND_SQL = f"""
WITH {JOINED_CTE}, a AS (
  SELECT {_DEATH_SQL} AS death,
         (2025 - year(fecha_nacimiento)
           - CASE WHEN month(fecha_nacimiento) > 7 OR (month(fecha_nacimiento) = 7 AND day(fecha_nacimiento) > 1)
                  THEN 1 ELSE 0 END) AS age
  FROM joined
)
SELECT (floor(age / 10) * 10)::INTEGER AS age_band, count(*)::BIGINT AS n_rows, sum(death)::BIGINT AS n_death,
       sum(death)::DOUBLE / count(*) AS death_rate
FROM a GROUP BY 1
"""


def payroll_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Joined rows in total and per death class."""
    return profile.class_counts(labelled_rows(spark, folder), LABEL)


PAYROLL_CLASS_COUNTS_SQL = f"""
WITH {JOINED_CTE}
SELECT count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE muerto IS NOT NULL)::BIGINT AS n_positive,
       count(*) FILTER (WHERE muerto IS NULL)::BIGINT AS n_negative
FROM joined
"""


def payroll_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Per death class present: rows and the balancing weight N / (2 n_c)."""
    return profile.class_weights(labelled_rows(spark, folder), LABEL).select(LABEL, "n_rows", "weight")


PAYROLL_CLASS_WEIGHTS_SQL = f"""
WITH {JOINED_CTE}, c AS (SELECT {_DEATH_SQL} AS death, count(*) AS n FROM joined GROUP BY 1)
SELECT death, n::BIGINT AS n_rows, (SELECT sum(n) FROM c)::DOUBLE / (2 * n) AS weight FROM c
"""


# --------------------------------------------------------------------------
# Profiles
# --------------------------------------------------------------------------


def joined_completeness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Share of non-null values per column of the joined training table
    (personal data dropped, flag and label added, marker dropped)."""
    return profile.completeness_profile(training_table(spark, folder))


_TRAIN_COLUMNS = [
    c
    for c in ([HOLDER_KEY] + [c for c in CLIENT_COLUMNS if c != HOLDER_KEY] + _PAYROLL_ONLY)
    if c not in PERSONAL_DATA_DENYLIST and c != DEATH_MARKER
] + [FLAG, LABEL]


def _profile_sql() -> str:
    counts = ", ".join(f"count({c}) AS {c}" for c in _TRAIN_COLUMNS)
    unpivot = " UNION ALL ".join(f"SELECT '{c}' AS feature, {c} AS nn FROM k" for c in _TRAIN_COLUMNS)
    return f"""
WITH {JOINED_CTE}, t AS (
  SELECT *, {_FLAG_SQL} AS holder_eq_insured, {_DEATH_SQL} AS death FROM joined
), k AS (SELECT count(*) AS n_all, {counts} FROM t),
u AS ({unpivot.replace(' FROM k', ', n_all FROM k')})
SELECT feature, nn::DOUBLE / n_all AS completeness, 1 - nn::DOUBLE / n_all AS null_fraction,
       (row_number() OVER (ORDER BY nn::DOUBLE / n_all, feature))::INTEGER AS rank
FROM u
"""


JOINED_COMPLETENESS_PROFILE_SQL = _profile_sql()


def most_complete_columns(spark: SparkSession, folder: str, fraction: float = 0.2) -> DataFrame:
    """The most complete fifth of the joined table's columns."""
    return profile.most_complete(joined_completeness_profile(spark, folder), fraction)


MOST_COMPLETE_COLUMNS_SQL = f"""
WITH p AS ({JOINED_COMPLETENESS_PROFILE_SQL}),
r AS (SELECT (row_number() OVER (ORDER BY completeness DESC, feature))::INTEGER AS rank, feature, completeness FROM p)
SELECT * FROM r WHERE rank <= (SELECT floor(count(*) * 0.2) FROM p)
"""


# --------------------------------------------------------------------------
# Samples
# --------------------------------------------------------------------------


def payroll_balanced_samples_stacked(spark: SparkSession, folder: str, k: int = N_SAMPLES) -> DataFrame:
    """Four overlapping class-balanced samples of the joined table, stacked
    and tagged ``g_id``; drawn by a hash of the payroll row id, so copies of
    a payroll row move together."""
    rows = labelled_rows(spark, folder)
    stacked = sampling.balanced_samples(rows, LABEL, PAYROLL_KEY, k=k, seed_prefix="sample", tag="g_id")
    return stacked.select(PAYROLL_KEY, HOLDER_KEY, LABEL, F.col("g_id").cast("int").alias("g_id"))


PAYROLL_BALANCED_SAMPLES_STACKED_SQL = f"""
WITH {JOINED_CTE}, t AS (SELECT ssid_datos_nomina, hsid_pensiones_cliente, {_DEATH_SQL} AS death FROM joined),
c AS (SELECT count(*)::DOUBLE AS n, count(*) FILTER (WHERE death = 1)::DOUBLE AS np,
             count(*) FILTER (WHERE death = 0)::DOUBLE AS nn FROM t),
g AS (SELECT range::INTEGER AS g_id FROM range(4))
SELECT t.ssid_datos_nomina, t.hsid_pensiones_cliente, t.death, g.g_id
FROM t, c, g
WHERE (t.death = 0 AND {uniform_sql("'sample' || g.g_id::varchar", 't.ssid_datos_nomina')} < c.np / c.n)
   OR (t.death = 1 AND {uniform_sql("'sample' || g.g_id::varchar", 't.ssid_datos_nomina')} < c.nn / c.n)
"""


def sample_overlap_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many payroll row ids appear in exactly k of the stacked samples."""
    return sampling.sample_overlap(payroll_balanced_samples_stacked(spark, folder), PAYROLL_KEY)


SAMPLE_OVERLAP_REPORT_SQL = f"""
WITH s AS ({PAYROLL_BALANCED_SAMPLES_STACKED_SQL}),
k AS (SELECT ssid_datos_nomina, count(DISTINCT g_id)::INTEGER AS k FROM s GROUP BY 1)
SELECT k, count(*)::BIGINT AS n_ids FROM k GROUP BY 1
"""


# --------------------------------------------------------------------------
# Training set and death model
# --------------------------------------------------------------------------


def pension_training_set_build(
    spark: SparkSession, folder: str, out_dir: str | None = None, k: int = N_SAMPLES
) -> DataFrame:
    """Builds the death-label training set and lands it under ``out_dir``
    (a fresh folder by default):

    * ``stacked_samples/``: k overlapping class-balanced samples of the joined
      table without personal data, tagged ``g_id``, as CSV with a header;
    * ``completeness_profile/``: the share of non-null values per column, CSV;
    * ``most_complete/``: the most complete fifth of the columns, CSV.

    Returns per sample: ``g_id, n_rows, n_death, n_alive``.
    """
    from rareline.sources.storage import output_dir

    target = out_dir or output_dir(spark, "pension_training_set")
    joined = with_flag_and_label(joined_table(spark, folder))
    counts = pipelines.build_training_set(joined, LABEL, PAYROLL_KEY, target, k, PERSONAL_DATA_DENYLIST)
    return counts.withColumnsRenamed({"n_positive": "n_death", "n_negative": "n_alive"})


PENSION_TRAINING_SET_BUILD_SQL = f"""
WITH s AS ({PAYROLL_BALANCED_SAMPLES_STACKED_SQL})
SELECT g_id, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE death = 1)::BIGINT AS n_death,
       count(*) FILTER (WHERE death = 0)::BIGINT AS n_alive
FROM s GROUP BY 1
"""


def leave_model_rows(spark: SparkSession, folder: str, k: int = N_SAMPLES) -> DataFrame:
    """The stacked balanced samples with the death model's features."""
    joined = with_flag_and_label(joined_table(spark, folder))
    age = completed_years("fecha_nacimiento", AGE_REFERENCE_DATE).alias("age")
    rows = joined.select(PAYROLL_KEY, LABEL, FLAG, age, *LEAVE_FEATURES)
    return sampling.balanced_samples(rows, LABEL, PAYROLL_KEY, k=k, seed_prefix="sample", tag="g_id")


def pension_leave_explainer(spark: SparkSession, folder: str, k: int = N_SAMPLES, train_share: float = 0.7) -> DataFrame:
    """Fits the death-label classifier on the stacked balanced samples and
    explains it: test ROC AUC and signed coefficients per feature (the
    holder's age, pension, regime and status, and the amount paid).

    The samples overlap, so the split is drawn on the payroll row id: a
    record and all its sampled copies land on the same side, and the sample
    tag is not a feature. Returns ``rank, feature, sign, coefficient,
    test_auc``.
    """
    return pipelines.explain_classifier(leave_model_rows(spark, folder, k), LABEL, PAYROLL_KEY, ["g_id"], train_share)


def pension_holder_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Per holder key in the payroll: rows (copies included), first and last
    movement day, rows carrying a death marker and the earliest leave day of
    those rows -- the span a holder was paid before a recorded death. Holders
    with hundreds of rows are reduced map-side before the shuffle."""
    rows = payroll(spark, folder).where(F.col(HOLDER_KEY).isNotNull())
    marked = F.col(DEATH_MARKER).isNotNull()
    return rows.groupBy(HOLDER_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("fecha_movimiento").alias("first_movement"),
        F.max("fecha_movimiento").alias("last_movement"),
        F.count_if(marked).alias("n_marked"),
        F.min(F.when(marked, F.col("fecha_baja"))).alias("leave_date"),
    )


PENSION_HOLDER_TIMELINE_SQL = """
SELECT hsid_pensiones_cliente, count(*)::BIGINT AS n_rows, min(fecha_movimiento) AS first_movement,
       max(fecha_movimiento) AS last_movement, count(*) FILTER (WHERE muerto IS NOT NULL)::BIGINT AS n_marked,
       min(fecha_baja) FILTER (WHERE muerto IS NOT NULL) AS leave_date
FROM pension_payroll WHERE hsid_pensiones_cliente IS NOT NULL GROUP BY 1
"""
