SELECT *, {{lossy_text}} AS value_str
FROM topic_records
WHERE topic = 'hello-world'
