-- uses: completed_rows
WITH lanes AS (
    SELECT ship_to_city, carrier, round(100 * sum(late) / count(*))::BIGINT AS pct
    FROM completed_rows
    GROUP BY ALL
)
SELECT ship_to_city,
       max(pct) FILTER (carrier = 'InHouse') AS inhouse_pct,
       max(pct) FILTER (carrier = 'Parcelwick') AS parcelwick_pct,
       max(pct) FILTER (carrier = 'Zephrail') AS zephrail_pct,
       max(pct) FILTER (carrier = 'Quillhaul') AS quillhaul_pct
FROM lanes
GROUP BY ALL
