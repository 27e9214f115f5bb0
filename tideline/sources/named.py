"""Publish DataFrames as Spark catalog tables for readers that don't use this library.

Each table is an external table over plain files. A version is fully written before the table points
to it, and each part is added atomically, so readers never see a partial write. Old versions remain
until a retention policy expires them.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tideline.sources import files

# Text formats would otherwise truncate timestamps to milliseconds.
_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"}


@dataclass(frozen=True)
class Namespace:
    """A namespace of `<name>.<table>` tables, stored under `folder` in any Spark file format."""

    spark: SparkSession
    name: str
    folder: str
    file_format: str = "parquet"

    def publish(
        self,
        table: str,
        schema: StructType,
        version: str,
        parts: Mapping[str, Callable[[], DataFrame]],
    ) -> str:
        """Publish the rows of all `parts` as `table` and return its fully qualified name.

        Parts already written for this version aren't recomputed. If the table exists but wasn't
        published from this directory, it is left unchanged and ValueError is raised.
        """
        spark = self.spark
        full_name = f"{self.name}.{table}"
        table_dir = files.qualify_path(spark, f"{self.folder}/{table}")
        location = f"{table_dir}/{self.file_format}-{version}"
        current_location = self._location(full_name)
        if current_location and not current_location.startswith(f"{table_dir}/"):
            raise ValueError(
                f"{full_name} exists and lies elsewhere, in {current_location}"
            )
        files.make_folder(spark, location)
        for part in parts.keys() - set(files.list_child_names(spark, location)):
            with files.temporary_folder(spark, f"{table_dir}/_staging") as staging_dir:
                parts[part]().to(schema).write.save(
                    staging_dir, self.file_format, **_OPTIONS
                )
                files.rename(spark, staging_dir, f"{location}/{part}")

        is_same_format = current_location and current_location.startswith(
            f"{table_dir}/{self.file_format}-"
        )
        if is_same_format and spark.table(full_name).schema == schema:
            spark.sql(
                f"ALTER TABLE {full_name} SET LOCATION {files.sql_literal(location)}"
            )
        else:
            namespace_location = files.sql_literal(
                files.qualify_path(spark, self.folder)
            )
            spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {self.name} LOCATION {namespace_location}"
            )
            spark.sql(f"DROP TABLE IF EXISTS {full_name}")
            options = {**_OPTIONS, "recursiveFileLookup": "true"}
            spark.catalog.createTable(
                full_name, location, self.file_format, schema, **options
            )
        spark.catalog.refreshTable(full_name)
        return full_name

    def _location(self, full_name: str) -> str | None:
        if not self.spark.catalog.tableExists(full_name):
            return None
        table_info = self.spark.sql(f"DESCRIBE TABLE EXTENDED {full_name}").collect()
        locations = [row.data_type for row in table_info if row.col_name == "Location"]
        return (
            files.qualify_path(self.spark, locations[-1]) if locations else "no folder"
        )
