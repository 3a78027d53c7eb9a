WITH layouts(table_name, kinds, required) AS (
    VALUES ('customers', ['id', 'text', 'text'], 1),
           ('sellers', ['id', 'text', 'text'], 1),
           ('products', ['id', 'text', 'text'], 1),
           ('market_orders', ['id', 'id', 'time', 'text', 'date', 'int'], 4),
           ('order_items', ['id', 'id', 'id', 'id', 'int', 'price', 'fee'], 5),
           ('shipments', ['id', 'id', 'text', 'text', 'time', 'text'], 3)
), records AS (
    SELECT line_id, table_name, kinds, required,
           regexp_replace(line_text, '\r$', '') || ',' AS record,
           regexp_extract_all(record, '("(?:[^"]|"")*"|[^",]*),', 1) AS fields,
           regexp_full_match(record, '(("([^"]|"")*"|[^",]*),)*')
               AND coalesce(len(fields) = len(kinds), false) AS is_sound
    FROM export_lines LEFT JOIN layouts USING (table_name)
    WHERE line_no > 1
), fields AS (
    SELECT line_id, required, unnest(kinds) AS kind, generate_subscripts(kinds, 1) AS place,
           unnest(fields) AS field
    FROM records
    WHERE is_sound
), texts AS (
    SELECT *, nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '') AS text
    FROM fields
), typed AS (
    SELECT *, CASE
        WHEN kind = 'text' THEN text
        WHEN kind = 'id' AND regexp_full_match(text, '-?\d+') THEN try_cast(text AS BIGINT)::VARCHAR
        WHEN kind = 'int' AND regexp_full_match(text, '-?\d+') THEN try_cast(text AS INT)::VARCHAR
        WHEN kind = 'price' AND regexp_full_match(text, '-?\d+(\.\d{1,2})?')
            THEN try_cast(text AS DECIMAL(12, 2))::VARCHAR
        WHEN kind = 'fee' AND regexp_full_match(text, '-?\d+(\.\d{1,4})?')
            THEN try_cast(text AS DECIMAL(5, 4))::VARCHAR
        WHEN kind = 'date' AND len(text) = 10 AND try_cast(text AS DATE)::VARCHAR = text THEN text
        WHEN kind = 'time' AND len(text) = 19 AND try_cast(text AS TIMESTAMP)::VARCHAR = text
            THEN text
    END AS value
    FROM texts
), checked AS (
    SELECT line_id, list(value ORDER BY place) AS v,
           CASE WHEN count(value) < count(text) THEN 'bad_value'
                WHEN bool_or(text IS NULL AND place <= required) THEN 'missing_value' END AS fault
    FROM typed
    GROUP BY line_id
)
SELECT line_id, table_name, v,
       CASE WHEN NOT is_sound THEN 'malformed'
            WHEN fault IS NOT NULL THEN fault
            WHEN line_id = first(line_id) OVER same_id THEN 'loaded'
            WHEN table_name IN ('order_items', 'shipments')
                 AND v IS NOT DISTINCT FROM first(v) OVER same_id THEN 'loaded'
            ELSE 'duplicate_key' END AS outcome
FROM records LEFT JOIN checked USING (line_id)
WINDOW same_id AS (PARTITION BY table_name, v[1], fault ORDER BY line_id)
