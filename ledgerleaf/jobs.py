"""Discovery of jobs that can be run by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerleaf.plans import (
    audit,
    balances,
    controls,
    customers,
    desk,
    estimates,
    inspection,
    intake,
    ledger,
    models,
    monitoring,
    publishing,
    report_checks,
    routing,
    service,
    single_statement,
    standing_ledger,
    statements,
    tracking,
    transfers,
    upkeep,
)
from ledgerleaf.streaming import intake as intake_streams
from ledgerleaf.streaming import ledger as ledger_streams
from ledgerleaf.streaming import statements as statement_streams
from ledgerleaf.streaming import tracking as tracking_streams

_JOB_MODULES = (
    single_statement,
    statements,
    publishing,
    report_checks,
    service,
    desk,
    intake,
    routing,
    tracking,
    upkeep,
    ledger,
    standing_ledger,
    balances,
    controls,
    customers,
    audit,
    monitoring,
    transfers,
    estimates,
    models,
    inspection,
    statement_streams,
    intake_streams,
    ledger_streams,
    tracking_streams,
)


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [p.name for p in signature.parameters.values() if p.default is p.empty]
    return required == ["spark", "tables"] and signature.return_annotation is DataFrame


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public ``(spark, tables) -> DataFrame`` functions, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(function)
    }
