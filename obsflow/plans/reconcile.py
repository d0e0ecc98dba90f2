"""The curated store compared with the raw telemetry it was loaded from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.functions.timefmt import month_label
from obsflow.operators.filters import allow_list_backfill
from obsflow.operators.multiset import copies, repeat_rows
from obsflow.operators.quality import existing_months_only
from obsflow.sources.store import TELEM_STORE, write_side_table


def reconcile(raw: DataFrame, stored: DataFrame, months: DataFrame, missing: str, batch: str) -> DataFrame:
    """Rows never stored and rows stored too often, for each device and month of ``months``.

    Rows that are missing go to the side table ``missing`` under the label ``batch``, each as often as it is missing.
    The store is only read. Both tables are shuffled once; what is kept from that holds texts of missing rows alone.
    """
    columns = TELEM_STORE.names
    wanted = existing_months_only(allow_list_backfill(raw), months)
    counted = copies(wanted, existing_months_only(stored, months), columns, ("_raw", "_stored"))
    lacking = F.greatest(F.col("_raw") - F.col("_stored"), F.lit(0))
    surplus = F.greatest(F.col("_stored") - F.col("_raw"), F.lit(0))
    compared = counted.select("ts", "device", F.when(lacking > 0, F.col("msg")).alias("msg"), "ec", "_raw", "_stored",
                              lacking.alias("_lacking"), surplus.alias("_surplus")).checkpoint()
    write_side_table(repeat_rows(compared.select(*columns, "_lacking"), "_lacking"), missing, batch)
    return compared.groupBy("device", month_label(F.col("ts")).alias("month")).agg(
        F.sum("_raw").alias("raw_rows"), F.sum("_stored").alias("stored_rows"),
        F.sum("_lacking").alias("missing_rows"), F.sum("_surplus").alias("surplus_rows"))
