"""Materialize a keyed topic as a table of the latest value per key."""

from pyspark.sql import DataFrame, SparkSession

from tideline import schemas
from tideline.operators import cdc
from tideline.sources.tables import ParquetTable
from tideline.streaming.flows import Target
from tideline.streaming.scd import Scd1Table

LATEST_VALUE_CDC_CONFIG = cdc.CdcConfig(
    keys=["topic", "record_key"],
    sequence_by=["record_ts", *schemas.RECORD_KEY],
    delete_when="record_value IS NULL",
    except_columns=["timestamp_type"],
)


class LatestValues:
    """Latest record per key. Tombstones delete the key; null-key records go to `keyless`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: cdc.CdcConfig = LATEST_VALUE_CDC_CONFIG,
    ):
        self.values = Scd1Table(spark, f"{path}/values", schemas.RECORD, rules)
        self.keyless = ParquetTable(spark, f"{path}/keyless", schemas.RECORD)
        self.target = Target(self._merge)

    def _merge(self, records: DataFrame, write_id: str) -> None:
        self.keyless.append(
            cdc.get_invalid_changes(records, self.values.rules), write_id
        )
        self.values.merge(records, write_id)
