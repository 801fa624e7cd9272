"""Register lakehouse tables in the Spark catalog so that SQL clients and dashboards can query them."""

import zlib
from functools import partial

from tillhouse.errors import TableError
from tillhouse.sources.lake import Lakehouse


def with_catalog_registration(lake: Lakehouse, prefix: str = "") -> Lakehouse:
    """Return the lakehouse with hooks that register or update each written table as `PREFIXlayer.name`."""
    return lake.guarded(partial(_check_no_name_conflict, lake, prefix)).observed(
        partial(_register, lake, prefix)
    )


def register_tables(lake: Lakehouse, prefix: str = "") -> list[str]:
    """Register all fully written tables as `PREFIXlayer.name` and return the registered names.

    Only external tables are replaced, so data files are not affected. A table that stores row-level change history
    exposes all changes through the catalog, so it is registered as `PREFIXlayer.name_changes`.
    """
    tables = lake.tables()
    for table in tables:
        _check_no_name_conflict(lake, prefix, table)
    return [_register(lake, prefix, table) for table in tables]


def _check_no_name_conflict(lake: Lakehouse, prefix: str, table: str) -> None:
    catalog = lake.spark.catalog
    qualified_name = f"{prefix}{table}"
    if (
        catalog.tableExists(qualified_name)
        and catalog.getTable(qualified_name).tableType != "EXTERNAL"
    ):
        raise TableError(
            f"the catalog has a {qualified_name} of its own; register under another prefix"
        )


def _register(lake: Lakehouse, prefix: str, table: str) -> str:
    spark = lake.spark
    schema = lake.read(table).schema.toNullable()
    partition_by = lake.partition_columns(table)
    layer = table.partition(".")[0]
    table_path = str(lake.location(table))
    for batch_column in set(partition_by) - set(schema.names):
        schema = schema.add(batch_column, "long")
        table = f"{table}_changes"
        _check_no_name_conflict(lake, prefix, table)
    qualified_name = f"{prefix}{table}"
    table_ddl = (
        f"({schema.toDDL()}) USING parquet"
        + f" PARTITIONED BY ({', '.join(partition_by)})" * bool(partition_by)
    )

    # Only drop the table if its location or definition changed, so it stays available to readers during a rerun.
    comment = f"tillhouse layout {zlib.crc32((table_path + table_ddl).encode()):08x}"
    if (
        spark.catalog.tableExists(qualified_name)
        and spark.catalog.getTable(qualified_name).description != comment
    ):
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": qualified_name})
    spark.sql(
        "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder",
        {"name": f"{prefix}{layer}", "folder": str(lake.root / layer)},
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) {table_ddl} LOCATION :folder COMMENT :comment",
        {"name": qualified_name, "folder": table_path, "comment": comment},
    )
    if partition_by:
        spark.sql(
            "REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", {"name": qualified_name}
        )
    spark.catalog.refreshTable(qualified_name)
    return qualified_name
