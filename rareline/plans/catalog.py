"""Jobs that look across the four source tables: schema listing and text
column cardinality (to spot identifier-like columns before encoding)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rareline.operators import profile
from rareline.sources.tables import SOURCE_TABLES, load_table

# Text columns of each source table, in stored order.
TEXT_COLUMNS = {
    "payment_txns": ["txn_type", "name_orig", "name_dest"],
    "insurance_claims": [
        "policy_state", "policy_csl", "insured_sex", "insured_education_level", "insured_occupation",
        "insured_hobbies", "insured_relationship", "incident_type", "collision_type", "incident_severity",
        "authorities_contacted", "incident_state", "incident_city", "incident_location", "property_damage",
        "police_report_available", "auto_make", "auto_model", "fraud_reported", "trailing_empty",
    ],
    "pension_clients": [
        "cliente_id", "poliza", "regimen_seg_social", "nombre_titular", "nombre", "apellido_paterno",
        "apellido_materno", "curp", "rfc", "email", "telefono", "calle", "num_exterior", "colonia",
        "localidad", "estatus_ind", "observaciones",
    ],
    "pension_payroll": [
        "numero_cliente_id", "poliza_id", "regimen_seg_social_id", "nombre_asegurado", "cuenta",
        "cve_tarjeta", "numero_seguro_social", "muerto", "colonia", "comentario",
    ],
}


def source_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: load_table(spark, folder, name) for name in SOURCE_TABLES}


def table_schema_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of the four tables with its 1-based position and short
    type name; only schemas are read."""
    return profile.schema_listing(spark, source_tables(spark, folder))


_TYPE_NAMES = (
    "CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' "
    "WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' "
    "ELSE lower(column_type) END"
)
TABLE_SCHEMA_LISTING_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (row_number() OVER ())::INTEGER AS position, column_name, {_TYPE_NAMES} AS data_type "
    f"FROM (DESCRIBE {t})"
    for t in SOURCE_TABLES
)


def category_cardinality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per text column of the four tables: non-null rows and distinct
    non-null values (exact comparison)."""
    return profile.cardinality_report(source_tables(spark, folder))


CATEGORY_CARDINALITY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count({c})::BIGINT AS n_non_null, "
    f"count(DISTINCT {c})::BIGINT AS n_distinct FROM {t}"
    for t, cols in TEXT_COLUMNS.items()
    for c in cols
)
