"""History table storage, where a redelivery replaces its whole submission and no others.

A ledger inside the history table tracks each submission's current delivery and record count.
Each replacement is logged before it starts and again when it completes, so the next run rewrites
any submission that an interrupted run left incomplete.
"""

from collections.abc import Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from bordereau.functions.sql import one_of
from bordereau.history.deliveries import (
    RECORD_KEY,
    SUBMISSION_KEY,
    validate_deliveries,
    join_delivery_metadata,
)
from bordereau.operators.rows import constant_frame, add_columns, summarize
from bordereau.operators.windows import over, top_per_group
from bordereau.plans.fact import fact_from_gl
from bordereau.plans.lookups import STANDARD_LOOKUPS, Lookups
from bordereau.plans.staging import standardize_gl
from bordereau.plans.submission import STAMP_COLUMNS, SUBMISSION_ID
from bordereau.sources.fact_table import (
    STORAGE_SORT_COLUMNS,
    read_fact,
    replace_submissions,
    require_fact_table,
)
from bordereau.sources.schemas import DELIVERIES, FACT, HISTORY
from bordereau.sources.tables import conform_to_schema, read_stored

# Approximate maximum number of records (about 1 KB each) that a task sorts, including retries.
RECORDS_PER_FILE = 250_000
# Records with more copies than this are deduplicated before the shuffle to avoid skew.
HEAVY_RETRIES = 100_000

# Spark ignores directories with a leading underscore when reading the parent table.
_LEDGER_PATH = "_applied/deliveries"
_LEDGER_SCHEMA = {
    **DELIVERIES,
    "n_records": "bigint",
    "withdrawn": "boolean",
    "done": "boolean",
}


class LedgerEntry(NamedTuple):
    """The delivery stored for a submission. If ``withdrawn``, the submission has no records."""

    delivery_id: int
    carrier_code: str
    eval_date: date
    received_at: datetime
    n_records: int = 0
    withdrawn: bool = False
    done: bool = True

    @property
    def submission(self) -> tuple[str, date]:
        """The submission key: carrier code and evaluation date."""
        return self.carrier_code, self.eval_date


class DeliveryCounts:
    """Received record counts per delivery, computed by scanning only the two ID columns."""

    def __init__(self, rows: DataFrame, entries: Sequence[LedgerEntry]):
        copy_counts_df = summarize(
            _filter_delivery_rows(rows, entries), RECORD_KEY, n="count(*)"
        )
        skewed_ids_expr = f"collect_list(if(n > {HEAVY_RETRIES}, record_id, NULL))"
        row_count_expr = f"sum(if(n > {HEAVY_RETRIES}, 1, n))"
        counts = summarize(
            copy_counts_df,
            ["delivery_id"],
            n_records="count(*)",
            n_rows=row_count_expr,
            heavy=skewed_ids_expr,
        ).collect()
        self.heavy_records = [record_id for row in counts for record_id in row.heavy]
        self._n_records = {row.delivery_id: row.n_records for row in counts}
        self._n_rows = {row.delivery_id: row.n_rows for row in counts}

    def counted(self, entry: LedgerEntry) -> LedgerEntry:
        """Return a copy of the entry with the received record count, marked as done."""
        return entry._replace(
            n_records=self._n_records.get(entry.delivery_id, 0), done=True
        )

    def n_rows(self, entry: LedgerEntry) -> int:
        """Return the delivery's row count including retries; ``heavy_records`` count once each."""
        return self._n_rows.get(entry.delivery_id, 0)


class HistoryStore:
    """A history table and its ledger. ``entries`` holds the latest entry per submission."""

    def __init__(self, spark: SparkSession, path: str):
        require_fact_table(spark, path)
        self._spark, self._path = spark, path
        ledger_df = read_stored(
            spark, f"{path}/{_LEDGER_PATH}", {**_LEDGER_SCHEMA, "step": "bigint"}
        )
        order_by = "step DESC, received_at DESC, delivery_id DESC"
        latest_rows = top_per_group(
            ledger_df.fillna(0).fillna(False), SUBMISSION_KEY, order_by, 1
        ).collect()
        entries = (LedgerEntry(*row[: len(_LEDGER_SCHEMA)]) for row in latest_rows)
        self.entries = {entry.submission: entry for entry in entries}
        self._step = max((row.step for row in latest_rows), default=0)

    def store(
        self,
        rows: DataFrame,
        pending: Sequence[LedgerEntry],
        counts: DeliveryCounts,
        lookups: Lookups,
    ) -> None:
        """Overwrite each pending entry's submission, or clear it if the entry is withdrawn."""
        if not pending:
            return
        self._enter([entry._replace(done=False) for entry in pending])
        fact_df = _build_partitioned_facts(
            rows, [entry for entry in pending if not entry.withdrawn], counts, lookups
        )
        submissions_df = add_columns(
            entries_to_df(self._spark, pending), submission_id=SUBMISSION_ID
        )
        replace_submissions(fact_df, self._path, submissions_df)
        self._enter(pending)

    def _enter(self, entries: Sequence[LedgerEntry]) -> None:
        self._step += 1
        entries_df = add_columns(
            entries_to_df(self._spark, entries), step=f"{self._step}L"
        )
        entries_df.coalesce(1).write.mode("append").parquet(
            f"{self._path}/{_LEDGER_PATH}"
        )
        self.entries |= {entry.submission: entry for entry in entries}


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the fact rows of every stored submission, with their record and delivery IDs."""
    return read_fact(spark, path, HISTORY)


def apply_deliveries(
    rows: DataFrame,
    deliveries: DataFrame,
    path: str,
    lookups: Lookups = STANDARD_LOOKUPS,
    reapply: bool = False,
    gated: bool = False,
) -> DataFrame:
    """Apply the given deliveries to the history table and return the updated table.

    Deliveries may be passed in any order and any number of times, each with all its rows so far.
    A submission is rewritten only if it has a newer delivery or its stored delivery has gained
    records. With ``reapply``, an equal record count also triggers a rewrite. A submission whose
    source rows are no longer available is left unchanged.

    If ``gated``, only deliveries that pass the error-level checks are applied. A stored delivery
    that now fails is replaced by the latest passing input delivery; if there is none, its
    submission is cleared.
    """
    history = HistoryStore(rows.sparkSession, path)
    deliveries_df = conform_to_schema(deliveries, DELIVERIES)
    incoming = [LedgerEntry(*row) for row in deliveries_df.collect()]
    existing = [entry for entry in history.entries.values() if not entry.withdrawn]
    if gated:
        outcomes = dict(
            validate_deliveries(rows, deliveries_df)
            .select("delivery_id", "outcome")
            .collect()
        )
        failed_ids = {
            key
            for key, outcome in outcomes.items()
            if outcome not in ("passed", "empty")
        }
        incoming = [
            entry for entry in incoming if outcomes[entry.delivery_id] == "passed"
        ]
        existing = [entry for entry in existing if entry.delivery_id not in failed_ids]

    oldest_first = sorted(
        [*existing, *incoming], key=lambda entry: (entry.received_at, entry.delivery_id)
    )
    latest_entries = {entry.submission: entry for entry in oldest_first}
    incoming_ids = {entry.delivery_id for entry in incoming}
    candidates = [
        entry
        for entry in latest_entries.values()
        if entry.delivery_id in incoming_ids or not entry.done
    ]
    counts = DeliveryCounts(rows, candidates)

    def needs_write(new: LedgerEntry) -> bool:
        old = history.entries.get(new.submission)
        if old is None or old.withdrawn or old.delivery_id != new.delivery_id:
            return True
        reprocess = reapply or not old.done
        return (
            new.n_records >= old.n_records
            if reprocess
            else new.n_records > old.n_records
        )

    pending = list(filter(needs_write, map(counts.counted, candidates)))
    for submission, old in history.entries.items():
        withdrawn = old._replace(withdrawn=True, done=True)
        if submission not in latest_entries and old != withdrawn:
            pending.append(withdrawn)
    history.store(rows, pending, counts, lookups)
    return read_history(rows.sparkSession, path)


def entries_to_df(spark: SparkSession, entries: Sequence[LedgerEntry]) -> DataFrame:
    """Convert ledger entries to a DataFrame."""
    return constant_frame(spark, _LEDGER_SCHEMA, entries)


def stage_records(rows: DataFrame, entries: Sequence[LedgerEntry]) -> DataFrame:
    """Stage the deliveries' general-liability rows with submission metadata, keeping retries."""
    return _stage_deliveries(
        _filter_delivery_rows(rows, entries), entries_to_df(rows.sparkSession, entries)
    )


def _stage_deliveries(
    rows: DataFrame, deliveries: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    return standardize_gl(
        join_delivery_metadata(rows, deliveries),
        keep=[*RECORD_KEY, *STAMP_COLUMNS, *keep],
    )


def _filter_delivery_rows(rows: DataFrame, entries: Sequence[LedgerEntry]) -> DataFrame:
    """Filter rows to the entries' deliveries, using a predicate that is pushed down to the scan."""
    delivery_ids = [entry.delivery_id for entry in entries]
    return rows.filter(one_of("delivery_id", delivery_ids) if entries else "false")


def _build_partitioned_facts(
    rows: DataFrame,
    pending: Sequence[LedgerEntry],
    counts: DeliveryCounts,
    lookups: Lookups,
) -> DataFrame:
    """Build fact rows, using one shuffle to both deduplicate and minimize files per delivery."""
    if counts.heavy_records:
        is_skewed = one_of("record_id", counts.heavy_records)
        rows = rows.filter(f"NOT {is_skewed}").union(rows.filter(is_skewed).distinct())
    spark = rows.sparkSession
    tasks_by_entry = _assign_write_tasks(
        pending, counts, spark.sparkContext.defaultParallelism
    )
    deliveries = constant_frame(
        spark,
        {**_LEDGER_SCHEMA, "first_task": "int", "n_files": "int"},
        [(*entry, tasks.start, len(tasks)) for entry, tasks in tasks_by_entry.items()],
    )
    task_expr = "CAST(first_task + pmod(xxhash64(record_id), n_files) AS INT) AS task"
    staged = _stage_deliveries(
        _filter_delivery_rows(rows, pending), deliveries, [task_expr]
    )
    # Partition by explicit ID, since hash partitioning would send several full files to one task.
    n_tasks = max((tasks.stop for tasks in tasks_by_entry.values()), default=1)
    return _build_deduplicated_facts(staged.repartitionById(n_tasks, "task"), lookups)


def _build_deduplicated_facts(staged: DataFrame, lookups: Lookups) -> DataFrame:
    """Build facts for the distinct staged rows, avoiding the two hash tables ``distinct`` needs.

    The window keys start with the storage sort columns and include the task, so the window shares
    the writer's sort and needs no shuffle. If a lookup join fans out a row, the resulting rows
    share its ``copy_no`` and are all kept.
    """
    numbered_df = add_columns(staged, copy_no="monotonically_increasing_id()")
    fact_df = fact_from_gl(
        numbered_df,
        lookups,
        keep=[name for name in numbered_df.columns if name not in FACT],
    )
    dedup_window = over(list(dict.fromkeys([*STORAGE_SORT_COLUMNS, *staged.columns])))
    flagged_df = add_columns(fact_df, is_first=f"copy_no = min(copy_no) {dedup_window}")
    return flagged_df.filter("is_first").selectExpr(*HISTORY)


def _assign_write_tasks(
    pending: Sequence[LedgerEntry], counts: DeliveryCounts, n_cores: int
) -> dict[LedgerEntry, range]:
    """Assign large deliveries one task per file, and bin-pack small ones without idling cores."""
    rows_per_task = min(RECORDS_PER_FILE, sum(map(counts.n_rows, pending)) // n_cores)
    tasks_by_entry = {}
    tasks = range(0)
    remaining_capacity = 0
    for entry in sorted(pending, key=counts.n_rows, reverse=True):
        n_rows = counts.n_rows(entry)
        if n_rows >= remaining_capacity:
            n_files = n_rows // RECORDS_PER_FILE + 1
            tasks = range(tasks.stop, tasks.stop + n_files)
            remaining_capacity = rows_per_task
        tasks_by_entry[entry] = tasks
        remaining_capacity -= n_rows
    return tasks_by_entry
