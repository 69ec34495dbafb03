-- The hand-written printer's line for every raw text record.
SELECT seq, '[src-topic] Key [' || coalesce(key, 'null') || '] Value[' || coalesce(value, 'null') || ']' AS line
FROM text_log
