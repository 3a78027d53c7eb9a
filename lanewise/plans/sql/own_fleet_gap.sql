-- uses: completed_rows
WITH rates AS (
    SELECT carrier, avg(late) AS rate,
           (SELECT avg(late) FROM completed_rows WHERE carrier = 'InHouse') AS own_rate
    FROM completed_rows
    WHERE carrier != 'InHouse'
    GROUP BY carrier
)
SELECT carrier, round((100 * rate)::DECIMAL(38, 12), 1)::DOUBLE AS delayed_pct,
       round((100 * own_rate)::DECIMAL(38, 12), 1)::DOUBLE AS own_pct,
       round((rate / nullif(own_rate, 0))::DECIMAL(38, 12), 2)::DOUBLE AS multiple
FROM rates
