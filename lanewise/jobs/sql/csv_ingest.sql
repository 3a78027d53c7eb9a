-- uses: judged_lines
SELECT line_id, table_name, outcome, if(outcome = 'loaded', v[1]::BIGINT, NULL) AS record_id
FROM judged_lines
