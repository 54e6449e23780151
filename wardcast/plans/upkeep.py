"""Warehouse maintenance: compaction and orphan detection for folders written by hourly jobs."""

from __future__ import annotations

from wardcast.sources.warehouse import Table, Warehouse

MAX_FOLDERS_PER_MONTH = 24


def compact(
    warehouse: Warehouse, max_folders: int = MAX_FOLDERS_PER_MONTH
) -> list[Table]:
    """Compact month partitions that exceed ``max_folders`` and return the affected tables."""
    compacted_tables = []
    for table in warehouse.tables():
        with warehouse.change() as txn:
            folders = txn.folders(table)
            fragmented_months = [
                month for month in folders if len(folders[month]) > max_folders
            ]
            if fragmented_months:
                txn.replace(
                    table, txn.read(table, fragmented_months), fragmented_months
                )
                compacted_tables.append(table)
    return compacted_tables


def find_unreferenced_folders(warehouse: Warehouse) -> list[str]:
    """Return the write folders with no referenced data, for a retention policy to expire.

    This includes uncommitted writes of running jobs, so only expire folders older than the
    longest job duration.
    """
    unreferenced_paths = []
    for table in warehouse.tables():
        referenced = {
            folder.removeprefix(f"{table.path}/").partition("/")[0]
            for folders in warehouse.folders(table).values()
            for folder in folders
        }
        unreferenced = sorted(set(warehouse.folder.children(table.path)) - referenced)
        unreferenced_paths += [
            warehouse.folder.path(f"{table.path}/{name}") for name in unreferenced
        ]
    return unreferenced_paths
