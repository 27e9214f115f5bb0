"""Reconcile records across the topic, bronze and the sink."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions.times import utc_date
from tideline.operators.grouping import first_per_key, union_by_name
from tideline.plans.bronze.state import get_latest_changes, live_rows
from tideline.schemas import RECORD_KEY


def reconcile(records: DataFrame, feed: DataFrame, sink_rows: DataFrame) -> DataFrame:
    """Count records per day by their presence in the topic, bronze and the sink."""
    layers = {"in_topic": records, "in_bronze": live_rows(feed), "in_sink": sink_rows}
    tagged_records = union_by_name(
        *[
            df.select(*RECORD_KEY, "record_ts", F.lit(True).alias(layer))
            for layer, df in layers.items()
        ]
    )
    return (
        tagged_records.groupBy(*RECORD_KEY)
        .agg(
            utc_date(F.min("record_ts")).alias("record_day"),
            *[(F.count(layer) > 0).alias(layer) for layer in layers],
        )
        .groupBy("record_day", *layers)
        .agg(F.count("*").alias("record_count"))
    )


def compute_refresh_impact(feed: DataFrame, sink_rows: DataFrame) -> DataFrame:
    """Return the records whose bronze rows would change in a full refresh from the sink.

    `effect` is 'lost', 'resurrected' (previously deleted), 'added', 'reverted' (to a pre-update
    payload) or 'copies_changed' (different row count). Payloads are compared by SHA-256.
    """
    payload_hash = F.unhex(F.sha2("value_str", 256)).alias("payload")
    current = get_latest_changes(feed.select("*", payload_hash)).select(
        *RECORD_KEY, "payload", "is_live"
    )
    sink_hashes = sink_rows.select(
        "record_id", "ingest_time", *RECORD_KEY, payload_hash
    )
    reloaded = first_per_key(sink_hashes, ["record_id"], ["ingest_time"]).select(
        *RECORD_KEY, "payload", F.lit(True).alias("is_reloaded")
    )
    record_counts = (
        union_by_name(current, reloaded)
        .groupBy(*RECORD_KEY, "payload")
        .agg(
            F.count("is_live").alias("ever"),
            F.count_if("is_live").alias("now"),
            F.count("is_reloaded").alias("after"),
        )
        .groupBy(*RECORD_KEY)
        .agg(
            F.sum("ever").alias("rows_ever"),
            F.sum("now").alias("rows_now"),
            F.sum("after").alias("rows_after"),
            F.expr("bool_or(now > 0 AND after = 0)").alias("loses_payload"),
        )
    )
    effect = F.expr("""CASE
            WHEN rows_now > 0 AND rows_after = 0 THEN 'lost'
            WHEN rows_now = 0 AND rows_after > 0 THEN if(rows_ever > 0, 'resurrected', 'added')
            WHEN loses_payload THEN 'reverted'
            WHEN rows_now <> rows_after THEN 'copies_changed'
        END""")
    classified = record_counts.select(
        *RECORD_KEY, effect.alias("effect"), "rows_now", "rows_after"
    )
    return classified.where("effect IS NOT NULL")
