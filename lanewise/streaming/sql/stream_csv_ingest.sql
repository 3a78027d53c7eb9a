-- uses: csv_ingest
SELECT table_name, file_name, count(outcome) AS records,
       count(*) FILTER (outcome IN ('loaded', 'duplicate_key')) AS accepted,
       count(*) FILTER (outcome = 'malformed') AS malformed,
       count(*) FILTER (outcome = 'bad_value') AS bad_value,
       count(*) FILTER (outcome = 'missing_value') AS missing_value
FROM export_lines LEFT JOIN csv_ingest USING (line_id, table_name)
GROUP BY ALL
