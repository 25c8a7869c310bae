"""Exactly-once appends and merges that tolerate retried and interrupted loads.

Table properties record the last load applied from each source, so a replayed load is skipped
without reading any data.
"""

import logging
from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import persisted
from starloom.storage.buckets import IdRangeBuckets
from starloom.storage.table import Table

logger = logging.getLogger(__name__)

LOAD_ID = "load_id"

_APPLIED_KEY_PREFIX = "applied "
_PENDING_APPEND_KEY = "appending"

# Reduces the union of existing and incoming rows to one row per key.
CombineFn = Callable[[DataFrame], DataFrame]
RewriteFn = Callable[[DataFrame | None], DataFrame]


class Load(NamedTuple):
    """Identifies a batch of rows. Load numbers increase monotonically per source, like streaming batch ids."""

    source: str
    number: int = 0

    @property
    def id(self) -> str:
        """The ``load_id`` value of the rows appended by this load."""
        return f"{self.source}#{self.number}"

    def mark(self, df: DataFrame) -> DataFrame:
        """Add this load's id to ``df`` as the ``load_id`` column."""
        return df.withColumn(LOAD_ID, F.lit(self.id))

    def as_note(self) -> dict[str, int]:
        """Return the table metadata entry that marks this load as applied."""
        return {_APPLIED_KEY_PREFIX + self.source: self.number}


def load_number() -> Column:
    """Extract the load number from a row's ``load_id``."""
    return F.substring_index(LOAD_ID, "#", -1).cast("bigint")


def run_number(last_loads: Iterable[int]) -> Column:
    """Return the one-based number of the run that appended a row, given each run's last load number."""
    return sum(
        ((load_number() > last_load).cast("int") for last_load in last_loads), F.lit(1)
    )


def recover_table(table: Table) -> dict[str, int]:
    """Complete or roll back interrupted writes, and return the last applied load number for each source."""
    if not table.exists():
        return {}
    notes = table.finish_rewrite()
    if notes.get(_PENDING_APPEND_KEY):
        _roll_back_append(table, notes[_PENDING_APPEND_KEY])
    return {
        key.removeprefix(_APPLIED_KEY_PREFIX): value
        for key, value in notes.items()
        if key.startswith(_APPLIED_KEY_PREFIX)
    }


def is_applied(table: Table, load: Load) -> bool:
    """Return whether ``load`` has been applied. Recovers the table first, so no partial loads remain."""
    applied = recover_table(table).get(load.source, -1) >= load.number
    if applied:
        logger.info("%s already holds load %s", table.name, load.id)
    return applied


def append_once(table: Table, df: DataFrame, load: Load) -> None:
    """Append ``df``, tagged with the load id, unless the load has already been applied."""
    if is_applied(table, load):
        return
    tagged_df = load.mark(df)
    table.create(tagged_df.schema)
    table.set_notes({_PENDING_APPEND_KEY: load.id})
    table.append(tagged_df)
    table.set_notes({_PENDING_APPEND_KEY: None, **load.as_note()})


def rows_of(table: Table, load: Load) -> DataFrame:
    """Return the rows that ``append_once`` added for ``load``. File statistics let Spark skip all other files."""
    return table.read().where(F.col(LOAD_ID) == load.id)


def rewrite_buckets(
    table: Table,
    changes_df: DataFrame,
    buckets: IdRangeBuckets,
    rewrite_fn: RewriteFn,
    notes: Mapping[str, int] | None = None,
) -> None:
    """Replace the existing rows whose id appears in ``changes_df`` with the output of ``rewrite_fn``.

    ``rewrite_fn`` receives the matched rows, or None if the table doesn't exist yet. Only the affected
    buckets are read and rewritten, and their unmatched rows are copied unchanged.
    """
    with persisted(changes_df):
        layout = buckets.layout(table, changes_df)
        if layout.stored is None:
            result_df = rewrite_fn(None)
        else:
            matched_df, unmatched_df = buckets.divide(layout.stored, changes_df)
            result_df = unmatched_df.unionByName(rewrite_fn(matched_df))
        table.rewrite(layout.assign(result_df), layout.touches, notes)


def merge(
    table: Table,
    changes_df: DataFrame,
    buckets: IdRangeBuckets,
    combine_fn: CombineFn,
    notes: Mapping[str, int] | None = None,
) -> None:
    """Upsert ``changes_df`` into a bucketed table. Existing rows are passed to ``combine_fn`` only if their id matches."""

    def merge_changes(matched_df: DataFrame | None) -> DataFrame:
        return combine_fn(
            changes_df if matched_df is None else matched_df.unionByName(changes_df)
        )

    rewrite_buckets(table, changes_df, buckets, merge_changes, notes)


def merge_once(
    table: Table,
    changes_df: DataFrame,
    load: Load,
    buckets: IdRangeBuckets,
    combine_fn: CombineFn,
) -> None:
    """Run ``merge`` unless the load has already been applied. The load is recorded in the same commit as its data."""
    if not is_applied(table, load):
        merge(table, changes_df, buckets, combine_fn, load.as_note())


def _roll_back_append(table: Table, load_id: str) -> None:
    """Remove the rows of an interrupted append, rewriting only the affected partitions.

    Spark only moves output files into the table at job commit, so there is usually nothing to remove.
    """
    table.adopt_partitions()
    existing_df = table.read()
    is_uncommitted = F.col(LOAD_ID).eqNullSafe(load_id)
    uncommitted_df = existing_df.where(is_uncommitted)
    if uncommitted_df.isEmpty():
        table.set_notes({_PENDING_APPEND_KEY: None})
        return
    logger.warning("taking back the unfinished load %s from %s", load_id, table.name)
    affected_partitions = []
    if table.partition:
        affected_partitions = [
            row[0]
            for row in uncommitted_df.select(table.partition).distinct().collect()
        ]
        existing_df = existing_df.where(
            F.col(table.partition).isin(affected_partitions)
        )
    table.rewrite(
        existing_df.where(~is_uncommitted),
        clear=affected_partitions,
        notes={_PENDING_APPEND_KEY: None},
    )
