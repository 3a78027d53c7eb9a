-- uses: earlier_figures, current_figures
SELECT coalesce(e.report, c.report) AS report, coalesce(e.key_1, c.key_1) AS key_1,
       coalesce(e.key_2, c.key_2) AS key_2, coalesce(e.measure, c.measure) AS measure,
       e.value AS earlier_value, c.value AS current_value,
       CASE WHEN e.report IS NULL THEN 'added' WHEN c.report IS NULL THEN 'removed'
            WHEN e.value IS NOT DISTINCT FROM c.value THEN 'unchanged'
            ELSE 'restated' END AS change_type
FROM earlier_figures e FULL JOIN current_figures c
  ON e.report = c.report AND e.measure = c.measure
 AND e.key_1 IS NOT DISTINCT FROM c.key_1 AND e.key_2 IS NOT DISTINCT FROM c.key_2
