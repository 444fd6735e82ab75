"""Jobs that upsert into the incremental ledger in place, preserving its bucketing and sort order.

Any job that uses the same folder as its input reads this ledger. Each run is atomic and rewrites
only the files affected by its postings.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import IntegerType, StructField, StructType

from ledgerleaf.functions.dates import date_bucket_conditions
from ledgerleaf.operators.upserts import has_non_null_key
from ledgerleaf.plans.defaults import CYCLE_END
from ledgerleaf.plans.ledger import split_valid_and_rejected, get_latest_upserts
from ledgerleaf.sources.clustered import ClusteredTable
from ledgerleaf.sources.keyed import BatchLog
from ledgerleaf.sources.schemas import LEDGER, LEDGER_KEY
from ledgerleaf.sources.tables import (
    LEDGER_LAYOUT,
    Tables,
    read_table,
    incremental_table_path,
)
from ledgerleaf.workspace import resolve_output_folder, scratch_scope

_SCHEMA = StructType([*LEDGER, StructField("last_run", IntegerType())])


class IncrementalLedger:
    """The incremental ``ledger`` table in ``out_dir``, initialized once from the input as run 0.

    ``last_run`` records the run that last wrote each posting. Rejected rows are stored by run
    number in ``rejected_staging`` or ``rejected_writes``.
    """

    def __init__(
        self, spark: SparkSession, tables: Tables, out_dir: str | None
    ) -> None:
        self._spark = spark
        self._tables = tables
        self._out_dir = resolve_output_folder(spark, out_dir)
        table_path = incremental_table_path(self._out_dir, "ledger")
        self.table = ClusteredTable(spark, table_path, _SCHEMA, LEDGER_LAYOUT)
        if not self.table.next_version():
            self.table.upsert(
                read_table(spark, tables, "ledger").withColumn("last_run", lit(0))
            )

    def load_staging(self) -> None:
        """Load the staging rows that pass validation in a single run."""
        with scratch_scope(self._spark):
            postings, rejected, _ = split_valid_and_rejected(self._spark, self._tables)
            self._run(postings, rejected, "rejected_staging")

    def apply(self, writes: DataFrame) -> None:
        """Apply full-row upserts in a single run, overriding earlier runs regardless of id."""
        with scratch_scope(self._spark):
            null_key_rows = writes.filter(~has_non_null_key(LEDGER_KEY)).distinct()
            self._run(get_latest_upserts(writes), null_key_rows, "rejected_writes")

    def _run(
        self, postings: DataFrame, rejected: DataFrame, reject_log_name: str
    ) -> None:
        run_no = self.table.next_version()
        reject_log = BatchLog(
            self._spark, f"{self._out_dir}/{reject_log_name}", rejected.schema
        )
        reject_log.append(rejected, run_no)
        self.table.upsert(postings.withColumn("last_run", lit(run_no)))


def load_standing_ledger(
    spark: SparkSession, tables: Tables, out_dir: str | None = None
) -> DataFrame:
    """Load the staging rows into the incremental ledger and return the updated ledger."""
    ledger = IncrementalLedger(spark, tables, out_dir)
    ledger.load_staging()
    return ledger.table.read()


def update_standing_ledger(
    spark: SparkSession, tables: Tables, out_dir: str | None = None
) -> DataFrame:
    """Apply the pending upserts to the incremental ledger and return the updated ledger."""
    ledger = IncrementalLedger(spark, tables, out_dir)
    ledger.apply(read_table(spark, tables, "ledger_upserts"))
    return ledger.table.read()


def standing_ledger_upkeep(
    spark: SparkSession,
    tables: Tables,
    out_dir: str | None = None,
    cuts: Sequence[date] = (CYCLE_END,),
) -> DataFrame:
    """Initialize the incremental ledger, load the staging rows, then apply upserts in batches.

    Each date in ``cuts`` starts a new batch, applied as its own run. A restart skips completed
    runs. The result includes each posting's bucket, file and position within that file.
    """
    ledger = IncrementalLedger(spark, tables, out_dir)
    if ledger.table.next_version() == 1:
        ledger.load_staging()
    upserts = read_table(spark, tables, "ledger_upserts")
    for run_filter in date_bucket_conditions(col("written_at"), cuts)[
        ledger.table.next_version() - 2 :
    ]:
        ledger.apply(upserts.filter(run_filter))
    return ledger.table.read_with_places()
