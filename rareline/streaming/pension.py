"""Stream job over arriving payroll loads: newly recorded deaths.

Payroll rows arrive in load-time (``carga_dt``) order. A death event is a
row whose death marker is present (any value); each payroll row id raises
one event, stamped with the load time of its first copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rareline.streaming.batches import BatchTable, file_stream, first_arrivals, new_in_batch, run_to_end

PAYROLL_SCHEMA = (
    "ssid_datos_nomina bigint, hsid_pensiones_cliente bigint, numero_cliente_id string, poliza_id string, "
    "nucleo_id int, regimen_seg_social_id string, nombre_asegurado string, cuenta string, cve_tarjeta string, "
    "numero_seguro_social string, monto_pago double, fecha_movimiento date, muerto string, fecha_baja date, "
    "colonia string, comentario string, carga_dt timestamp_ntz"
)
KEY = "ssid_datos_nomina"


class DeathEvents:
    """Lands each newly recorded death once in ``<out>/deaths``."""

    def __init__(self, out: str):
        self.deaths = BatchTable(
            f"{out}/deaths", "ssid_datos_nomina bigint, hsid_pensiones_cliente bigint, fecha_baja date, first_load timestamp_ntz"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        """Marked rows only; per payroll row id its first load (state)."""
        marked = stream.where(F.col("muerto").isNotNull())
        return first_arrivals(marked, KEY, ["carga_dt", "hsid_pensiones_cliente", "fecha_baja"], "carga_dt")

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        fresh = new_in_batch(changed, KEY)
        self.deaths.write(fresh.withColumnRenamed("carga_dt", "first_load"), batch_id)

    def view(self, spark: SparkSession) -> DataFrame:
        return self.deaths.first_per_key(spark, KEY)


def run_death_events(spark: SparkSession, landing: str, out: str, checkpoint: str) -> DataFrame:
    job = DeathEvents(out)
    run_to_end(job.transform(file_stream(spark, landing, PAYROLL_SCHEMA)), job, checkpoint)
    return job.view(spark)
