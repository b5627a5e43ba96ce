"""Register stored tables in the catalog as typed, commented external tables, and define views."""

import hashlib

from pyspark.sql import SparkSession

from gradyield.schemas import Field, TableSpec
from gradyield.sources.versions import VersionedFolder

_DEFINITION_PROPERTY = "gradyield.definition"
_PATH_PROPERTY = "gradyield.path"
_VERSION_PROPERTY = "gradyield.version"


def create_namespace(spark: SparkSession, namespace: str, path: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION {_quote_literal(path)}"
    )


def register_view(spark: SparkSession, namespace: str, name: str, sql: str) -> None:
    """Create or replace the view ``namespace.name``, substituting the namespace for ``{ns}``."""
    query = sql.replace("{ns}", f"`{namespace}`")
    spark.sql(f"CREATE OR REPLACE VIEW `{namespace}`.`{name}` AS {query}")


def register_external_table(
    spark: SparkSession, namespace: str, spec: TableSpec, path: str
) -> None:
    """Create an external table over existing Parquet files without copying them."""
    table = f"`{namespace}`.`{spec.name}`"
    spark.sql(
        f"CREATE TABLE {table} ({spec.ddl}) USING parquet LOCATION {_quote_literal(path)}"
    )


def register_table(
    spark: SparkSession, namespace: str, spec: TableSpec, folder: VersionedFolder
) -> None:
    """Create ``namespace.table`` if it does not exist and point it at the folder's current files.

    The folder is the source of truth. If a run fails before this step, the next run syncs the
    catalog.
    """
    table = f"`{namespace}`.`{spec.name}`"
    registered_version = _ensure_table(spark, namespace, table, spec, folder.path)
    versions = folder.pointer.parts
    changed = {
        part: folder.locations([part])[0]
        for part in versions
        if versions[part] > registered_version
    }
    if spec.partition:
        _sync_partitions(spark, table, set(versions), changed)
    elif changed:
        spark.sql(
            f"ALTER TABLE {table} SET LOCATION {_quote_literal(folder.locations()[0])}"
        )
    if changed:
        latest_version = _quote_literal(max(versions.values()))
        spark.sql(
            f"ALTER TABLE {table} SET TBLPROPERTIES ('{_VERSION_PROPERTY}' = {latest_version})"
        )


def _ensure_table(
    spark: SparkSession, namespace: str, table: str, spec: TableSpec, path: str
) -> str:
    """Create the table, or recreate it if its definition changed; return its registered version."""
    partitioning = f"PARTITIONED BY ({spec.partition})" if spec.partition else ""
    definition = (
        f"({', '.join(map(_column_ddl, spec.fields))}) USING parquet {partitioning} "
        f"COMMENT {_quote_literal(spec.comment)}"
    )
    digest = hashlib.sha256(definition.encode()).hexdigest()
    if spark.catalog.tableExists(table):
        properties = dict(spark.sql(f"SHOW TBLPROPERTIES {table}").collect())
        if properties.get(_PATH_PROPERTY) != path:
            raise ValueError(
                f"{table} belongs to something else; choose another namespace"
            )
        if properties.get(_DEFINITION_PROPERTY) == digest:
            return properties.get(_VERSION_PROPERTY, "")
        # The table is external, so dropping it removes only the metadata, not the data files.
        spark.sql(f"DROP TABLE {table}")

    create_namespace(spark, namespace, path.rpartition("/")[0])
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} {definition} LOCATION {_quote_literal(f'{path}/empty')} "
        f"TBLPROPERTIES ('{_PATH_PROPERTY}' = {_quote_literal(path)}, '{_DEFINITION_PROPERTY}' = '{digest}')"
    )
    return ""


def _sync_partitions(
    spark: SparkSession, table: str, current: set[str], changed: dict[str, str]
) -> None:
    registered = {part for (part,) in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    add_clauses = [
        f"{_partition_clause(p)} LOCATION {_quote_literal(changed[p])}"
        for p in changed.keys() - registered
    ]
    if add_clauses:
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(add_clauses)}")
    for part in changed.keys() & registered:
        spark.sql(
            f"ALTER TABLE {table} {_partition_clause(part)} SET LOCATION {_quote_literal(changed[part])}"
        )
    # The table is external, so dropping a partition does not delete its data files.
    for part in registered - current:
        spark.sql(f"ALTER TABLE {table} DROP {_partition_clause(part)}")


def _column_ddl(field: Field) -> str:
    default = f" DEFAULT {field.default}" if field.default else ""
    comment = f" COMMENT {_quote_literal(field.comment)}" if field.comment else ""
    return f"`{field.name}` {field.type}{default}{comment}"


def _partition_clause(part: str) -> str:
    column, _, value = part.partition("=")
    return f"PARTITION ({column} = {_quote_literal(value)})"


def _quote_literal(text: str) -> str:
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))
