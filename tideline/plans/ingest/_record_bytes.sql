-- The seven record columns of the current row, joined by '||'.
SELECT coalesce(record_key || '||'::BLOB, ''::BLOB)
    || coalesce(record_value || '||'::BLOB, ''::BLOB)
    || encode(concat_ws(
        '||', topic, topic_partition, record_offset, timezone('UTC', record_ts), timestamp_type
    ))
