"""Removing old table versions, and personal data from all versions of a table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lockstep.functions.columns import col
from lockstep.operators.diff import join_around_null_keys
from lockstep.sources.tables import VersionedTable


class Expiry(NamedTuple):
    """Versions removed by a run, and unused file sets that earlier runs wrote and this one therefore left in place."""

    versions: list[int]
    left_files: list[str]


class ClonedVersionError(RuntimeError):
    """A clone still needs a version that has to go."""


def cloned_versions(table: VersionedTable) -> dict[int, str]:
    """The versions of ``table`` that zero-copy clones were made of, each with the root of such a clone."""
    made_from = [(m["info"], clone.root) for clone in table.clones() for m in clone.history()]
    return {info["source_version"]: root for info, root in made_from if info.get("operation") == "shallow_clone" and info["source"] == table.root}


def remove_versions(table: VersionedTable, versions: Iterable[int]) -> Expiry:
    """Make ``versions`` unreadable and delete the files that no other version and no clone uses.

    Each version is marked as removed before any file goes, and files of kept versions are never touched: a run that stops halfway leaves every
    kept version readable, and the next one deletes what is left. Only files written by this process are deleted. Those of earlier runs are
    returned, for the storage's own clean-up rules. Don't clone the table meanwhile.
    """
    versions = sorted(versions)
    for v in versions:
        table._fs.write_new(table._expired_path(v), b"")
    paths = lambda manifests: {p["path"] for m in manifests for p in m["parts"]}
    used = paths(table.history()).union(*[paths(clone.history()) for clone in table.clones()])
    unused = sorted(p for p in paths(table._logged_manifest(v) for v in table.expired_versions()) - used if table._fs.exists(p))
    return Expiry(versions, [p for p in unused if not table.delete_own(p)])


def expire_versions(table: VersionedTable, keep: int = 2) -> Expiry:
    """Remove all versions but the newest ``keep`` and those that clones were made of. A second run removes nothing."""
    if keep < 1:
        raise ValueError("the current version can't be removed")
    cloned = cloned_versions(table)
    return remove_versions(table, [v for v in table.versions()[:-keep] if v not in cloned])


def erase(table: VersionedTable, people: DataFrame, key: str, columns: Sequence[str]) -> Expiry:
    """Set ``columns`` to NULL in all rows of the ``people`` (a table with ``key``), and remove the older versions that still hold such values.

    Writes nothing if the current version holds none. Rows with a NULL key are never erased. If a clone was made of a version that has to go, the others
    go and :class:`ClonedVersionError` is raised: erase in the clone, delete it, and run again.
    """
    chosen = people.select(col(key)).filter(col(key).isNotNull()).distinct().withColumn("_erase", F.lit(True))
    marked = lambda version=None: join_around_null_keys(table.read(version), chosen, [key], "left")
    holds = lambda version=None: not marked(version).filter(F.col("_erase") & F.coalesce(*[col(c).cast("string") for c in columns]).isNotNull()).isEmpty()
    if holds():
        rows, schema = marked(), table.schema()
        table.overwrite(rows.select(*[F.when(F.col("_erase"), F.lit(None)).otherwise(col(f.name)).cast(f.dataType).alias(f.name) if f.name in columns
                                      else col(f.name) for f in schema.fields]), {"operation": "erase"})
    old, cloned = [v for v in table.versions()[:-1] if holds(v)], cloned_versions(table)
    result = remove_versions(table, [v for v in old if v not in cloned])
    needed = {v: cloned[v] for v in old if v in cloned}
    if needed:
        raise ClonedVersionError(f"versions of {table.root} still hold erased values for their clones: {needed}")
    return result
