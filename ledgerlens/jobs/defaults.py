"""Default job settings. Fixed timestamps keep results reproducible."""

from datetime import datetime

from pyspark.sql import SparkSession

from ledgerlens.runtime.scratch import new_scratch_path
from ledgerlens.sources.warehouse import Warehouse

# Snapshot time of the bank's stored tables, and load time of the next delivery.
AS_OF = datetime(2025, 6, 30, 12)
RUN_AT = datetime(2025, 8, 1, 6)


def get_warehouse(spark: SparkSession, output: str | None) -> Warehouse:
    """Return the warehouse at ``output``, or an empty one in the shared scratch directory."""
    return Warehouse(spark, output or new_scratch_path(spark, "warehouse"))


def resolve_run_time(output: str | None, run_at: datetime | None) -> datetime:
    """Return ``run_at`` if given, else the current time if ``output`` is set, else ``RUN_AT``.

    By default, each load into a persistent warehouse is therefore a new run.
    """
    return run_at or (datetime.now() if output else RUN_AT)
