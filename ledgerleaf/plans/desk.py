"""Incremental request submission, fulfilment and tracking on one request table and report folder.

Each step runs independently and commits one batch of changes, or none if there is nothing to do.
Steps are atomic and idempotent: a failed step commits nothing, and repeating one is a no-op.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from ledgerleaf.functions.dates import date_bucket_conditions, utc_literal
from ledgerleaf.functions.requests import SUBMITTED
from ledgerleaf.operators.requests import (
    resolve_lookups,
    get_rejected_forms,
    parse_forms,
    tracking_columns,
)
from ledgerleaf.operators.sequence import MAX_ID, assign_sequence
from ledgerleaf.operators.upserts import get_latest_per_key
from ledgerleaf.plans.defaults import GENERATED_AT
from ledgerleaf.plans.service import process_pending_requests
from ledgerleaf.sources.clock import get_or_create_batch_time
from ledgerleaf.sources.keyed import (
    BATCH_ID_COLUMN,
    COMPACT_EVERY,
    BatchLog,
    KeyedTable,
)
from ledgerleaf.sources.schemas import REQUEST_KEY, REQUESTS
from ledgerleaf.sources.tables import (
    Tables,
    has_incremental_table,
    read_table,
    incremental_table_path,
)
from ledgerleaf.workspace import (
    materialize,
    materialize_with_metrics,
    resolve_output_folder,
    scratch_scope,
)

# Audit columns added to each request: its source form and intake run, and its latest fulfilment.
_HISTORY_SCHEMA = """
    form_id BIGINT, run_no INT,
    served_round INT, line_count BIGINT, report_name STRING, generated_at TIMESTAMP_NTZ
"""
_FULFILMENT_COLUMNS = ["served_round", "line_count", "report_name"]


class RequestDesk:
    """Manages the ``requests`` and ``rejected_forms`` tables and the ``reports`` in ``out_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        tables: Tables,
        out_dir: str | None,
        compact_every: int = COMPACT_EVERY,
    ) -> None:
        self._spark = spark
        self._tables = tables
        self.out_dir = resolve_output_folder(spark, out_dir)
        self._schema = StructType(
            [*REQUESTS, *StructType.fromDDL(_HISTORY_SCHEMA)]
        ).toNullable()

        def open_table(
            name: str, schema: StructType, keys: Sequence[str]
        ) -> KeyedTable:
            return KeyedTable(
                spark,
                incremental_table_path(self.out_dir, name),
                schema,
                keys,
                compact_every,
            )

        self._requests = open_table("requests", self._schema, REQUEST_KEY)
        error_schema = StructType.fromDDL("form_id BIGINT, error_text STRING")
        self._rejected = open_table("rejected_forms", error_schema, ["form_id"])

    def open(self, take_over: bool) -> "RequestDesk":
        """Create the table if missing, seeded with the input requests if ``take_over`` is set."""
        if not has_incremental_table(self._spark, self.out_dir, "requests"):
            initial_requests = (
                read_table(self._spark, self._tables, "requests")
                if take_over
                else self.read()
            )
            self._requests.seed(initial_requests.to(self._schema))
        return self

    def read(self) -> DataFrame:
        """Read the current snapshot of the request table, including audit columns."""
        return self._requests.read()

    def submit(self, forms: DataFrame) -> None:
        """Upsert accepted forms as ``SUBMITTED``, skipping keys already written by a later form.

        An existing request keeps only its download link, which is hidden until it completes again.
        """
        with scratch_scope(self._spark):
            accepted, job_id_range = self._accepted(forms)
            in_range = self.read().filter(col("job_id").between(*job_id_range))
            existing = in_range.select(
                *REQUEST_KEY, "link_download", col("form_id").alias("known_id")
            )
            latest = get_latest_per_key(accepted, REQUEST_KEY, "form_id")
            joined = latest.join(existing, REQUEST_KEY, "left")
            self._commit(joined.filter("known_id IS NULL OR known_id < form_id"))

    def submit_in_sequence(self, forms: DataFrame) -> None:
        """Assign sequential job ids to new accepted forms and commit them as one numbered run.

        The sequence is saved after the requests. If an attempt fails between the two writes, the
        retry counts the ids already assigned in the table, so none is skipped or reused.
        """
        run_no = self.finished_runs() + 1
        sequence_log = self._sequence()
        next_value = (
            sequence_log.read([run_no - 1]).first()["next_value"] if run_no > 1 else 1
        )
        assigned_count = self.read().filter(col("run_no") == run_no).count()
        with scratch_scope(self._spark):
            accepted, _ = self._accepted(forms)
            new_forms = materialize(accepted.join(self.read(), "form_id", "left_anti"))
            sequenced, next_value = assign_sequence(
                new_forms,
                ["submitted_at", "form_id"],
                (next_value + assigned_count - 1) % MAX_ID + 1,
            )
            id_columns = {"job_id": col("sequence_id"), "run_no": lit(run_no)}
            self._commit(sequenced.withColumns(id_columns))
        sequence_log.append_row(run_no, next_value=next_value)

    def finished_runs(self) -> int:
        """Return the number of completed ``submit_in_sequence`` runs."""
        return max(self._sequence().batch_ids(), default=0)

    def serve(
        self, generated_at: datetime | None = None, round_no: int | None = None
    ) -> None:
        """Publish reports for all pending requests, then upsert their outcomes and download links.

        If ``generated_at`` is omitted, documents show the time of this batch's first attempt.
        """
        with scratch_scope(self._spark):
            pending = (
                self.read()
                .filter(col("job_status") == SUBMITTED)
                .drop(*_FULFILMENT_COLUMNS)
            )
            pending, metrics = materialize_with_metrics(pending, waiting=count("*"))
            if not metrics["waiting"]:
                return
            batch_id = self._requests.next_batch_id()
            batch_times_path = f"{self.out_dir}/serving_times"
            batch_time = generated_at or get_or_create_batch_time(
                self._spark, batch_times_path, batch_id
            )
            processed = process_pending_requests(
                self._spark, self._tables, pending, self.out_dir, batch_time
            )
            audit_columns = {
                "served_round": lit(round_no),
                "generated_at": utc_literal(batch_time),
            }
            self._requests.upsert(
                processed.withColumns(audit_columns).to(self._schema), batch_id
            )

    def requeue(self, keys: DataFrame) -> None:
        """Reset the requests matching ``keys`` to ``SUBMITTED``."""
        with scratch_scope(self._spark):
            matched = self.read().join(keys, REQUEST_KEY, "left_semi")
            self._commit(matched.withColumn("job_status", lit(SUBMITTED)))

    def board(self) -> DataFrame:
        """Return the tracking view of every request, with its latest fulfilment results."""
        return self.read().select(
            *REQUEST_KEY, *tracking_columns(), *_FULFILMENT_COLUMNS
        )

    def _accepted(self, forms: DataFrame) -> tuple[DataFrame, tuple[int, int]]:
        """Upsert rejected forms; return the accepted ones as requests, with their job id range."""
        parsed, metrics = materialize_with_metrics(
            parse_forms(forms.distinct()),
            self._spark,
            rejected=count("error_text"),
            first=F.min("job_id"),
            last=F.max("job_id"),
        )
        if metrics["rejected"]:
            self._rejected.upsert(
                get_rejected_forms(parsed), self._rejected.next_batch_id()
            )
        return parsed.filter("accepted"), (metrics["first"], metrics["last"])

    def _commit(self, df: DataFrame) -> None:
        changes, metrics = materialize_with_metrics(
            df.to(self._schema), changes=count("*")
        )
        if metrics["changes"]:
            self._requests.upsert(changes, self._requests.next_batch_id())

    def _sequence(self) -> BatchLog:
        schema = StructType.fromDDL("next_value BIGINT")
        return BatchLog(self._spark, f"{self.out_dir}/job_sequence", schema)


def submit_forms(
    spark: SparkSession, tables: Tables, out_dir: str | None = None
) -> DataFrame:
    """Upsert new form submissions into the incremental request table and return its tracking view.

    The first job to use an ``out_dir`` seeds the table from the input ``requests``.
    """
    desk = RequestDesk(spark, tables, out_dir).open(take_over=True)
    desk.submit(read_table(spark, tables, "request_forms"))
    return desk.board()


def submit_numbered_forms(
    spark: SparkSession, tables: Tables, out_dir: str | None = None
) -> DataFrame:
    """Like ``submit_forms``, but assign job ids from a persisted sequence to avoid collisions."""
    desk = RequestDesk(spark, tables, out_dir).open(take_over=True)
    desk.submit_in_sequence(read_table(spark, tables, "request_forms"))
    return desk.board()


def serve_requests(
    spark: SparkSession, tables: Tables, out_dir: str | None = None
) -> DataFrame:
    """Process pending requests in the incremental table and return the updated tracking view."""
    desk = RequestDesk(spark, tables, out_dir).open(take_over=True)
    desk.serve()
    return desk.board()


def sequenced_request_intake(
    spark: SparkSession,
    tables: Tables,
    out_dir: str | None = None,
    cuts: Sequence[date] = (date(2024, 1, 1), date(2024, 3, 1)),
) -> DataFrame:
    """Ingest form submissions in runs, assigning job ids 1, 2, 3, ... from a persisted sequence.

    The table starts empty, and each date in ``cuts`` starts a new run. Within a run, ids are
    ordered by submission time, with ``form_id`` as the tiebreaker. A restart skips completed runs.
    """
    desk = RequestDesk(spark, tables, out_dir).open(take_over=False)
    forms = read_table(spark, tables, "request_forms")
    for run_filter in date_bucket_conditions(col("submitted_at"), cuts)[
        desk.finished_runs() :
    ]:
        desk.submit_in_sequence(forms.filter(run_filter))
    return desk.read().select(*REQUESTS.names, "form_id", "run_no")


def standing_request_service(
    spark: SparkSession,
    tables: Tables,
    out_dir: str | None = None,
    cuts: Sequence[date] = (date(2024, 2, 1),),
    generated_at: datetime | None = GENERATED_AT,
) -> DataFrame:
    """Submit, serve and track cycle by cycle on the standing table, and return all answers.

    The table starts with the input's ``requests``, and each day of ``cuts`` begins the forms and
    lookups of another cycle, whose number is ``round_no``. Answers are kept in
    ``tracking_answers``, and a restart skips the cycles that have them.
    """
    desk = RequestDesk(spark, tables, out_dir).open(take_over=True)
    forms = read_table(spark, tables, "request_forms")
    lookups = read_table(spark, tables, "track_lookups")
    schema = resolve_lookups(lookups, desk.board()).schema
    results_log = BatchLog(spark, f"{desk.out_dir}/tracking_answers", schema)
    cycle_filters = zip(
        *(
            date_bucket_conditions(col(name), cuts)
            for name in ("submitted_at", "looked_at")
        )
    )
    for round_no, (form_filter, lookup_filter) in enumerate(cycle_filters, 1):
        if not results_log.has(round_no):
            desk.submit(forms.filter(form_filter))
            desk.serve(generated_at, round_no)
            results_log.append(
                resolve_lookups(lookups.filter(lookup_filter), desk.board()), round_no
            )
    round_col = col(BATCH_ID_COLUMN).cast("int").alias("round_no")
    return results_log.read().select("lookup_id", round_col, *schema.names[1:])
