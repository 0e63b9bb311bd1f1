"""Loading raw lines and records into typed tables. Invalid rows are quarantined with a reject reason."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfmill.operators.skew import skew_join
from shelfmill.plans.records import (
    PATH_FIELDS,
    check_category_lines,
    check_commodity_records,
)
from shelfmill.sources.store import Transaction, Store, Table

FILES = Table("files", "file_name string")

CATEGORY_RECORDS = Table(
    "category_records",
    "file_name string, byte_offset bigint, cat_id bigint, parent_cat_id bigint, shop_id int, cat_name string",
)
CATEGORY_QUARANTINE = Table(
    "category_quarantine",
    "file_name string, byte_offset bigint, line_text string, reject_reason string",
)
COMMODITY_RECORDS = Table(
    "commodity_records",
    "file_name string, record_key bigint, commodity_id bigint, "
    + ", ".join(f"field_{number} string" for number in PATH_FIELDS),
)
COMMODITY_QUARANTINE = Table(
    "commodity_quarantine",
    "file_name string, record_key bigint, record_text string, reject_reason string",
)


def claim_new_files(
    txn: Transaction, df: DataFrame, files: DataFrame | None = None
) -> DataFrame | None:
    """Register the files that have not been ingested yet and return their rows, or None if no file is new.

    File names are committed in the same transaction as their data, so each file is ingested exactly once despite
    redelivery or interrupted runs. ``df`` must contain whole files. If ``files`` already lists every
    ``file_name`` in ``df``, the rows are not scanned to find the names.
    """
    incoming = df if files is None else files
    new_files = (
        incoming.select("file_name")
        .distinct()
        .join(txn.read(FILES), "file_name", "anti")
    )
    claimed_files = txn.append(FILES, new_files)
    return (
        None
        if claimed_files.isEmpty()
        else skew_join(df, claimed_files, ["file_name"], "semi")
    )


def load_category_lines(store: Store, lines: DataFrame) -> None:
    """Load each line of the new dump files into either ``CATEGORY_RECORDS`` or ``CATEGORY_QUARANTINE``."""
    _load(store, lines, check_category_lines, CATEGORY_RECORDS, CATEGORY_QUARANTINE)


def load_commodity_records(store: Store, records: DataFrame) -> None:
    """Load each record of the new files into either ``COMMODITY_RECORDS`` or ``COMMODITY_QUARANTINE``."""
    _load(
        store, records, check_commodity_records, COMMODITY_RECORDS, COMMODITY_QUARANTINE
    )


def build_load_report(store: Store, target: Table, quarantine: Table) -> DataFrame:
    """Return all ingested rows: valid rows with their fields and quarantined rows with their ``reject_reason``."""
    snapshot = store.snapshot()
    all_rows = snapshot.read(target).unionByName(
        snapshot.read(quarantine), allowMissingColumns=True
    )
    return all_rows.select(*target.columns, "reject_reason")


def _load(
    store: Store,
    df: DataFrame,
    validate: Callable[[DataFrame], DataFrame],
    target: Table,
    quarantine: Table,
) -> None:
    txn = store.begin()
    if (new_rows := claim_new_files(txn, df)) is not None:
        txn.append_either(
            validate(new_rows), col("reject_reason").isNull(), target, quarantine
        )
        txn.commit()
