WITH exposed AS (
    SELECT DISTINCT room_id, code, unnest([start_s, start_s + 30]) AS pane_s
    FROM alerts JOIN sensors USING (sensor_id)
    WHERE room_id IS NOT NULL
),
spells AS (
    SELECT exposure_date, room_id, code, 30 * count(*) AS seconds
    FROM (
        SELECT *, make_timestamp(pane_s * 1000000)::DATE AS exposure_date,
               pane_s - 30 * row_number() OVER (PARTITION BY room_id, code ORDER BY pane_s) AS spell
        FROM exposed
    )
    GROUP BY exposure_date, room_id, code, spell
)
SELECT exposure_date, room_id, code, sum(seconds)::BIGINT AS exposed_seconds,
       count(*) AS n_spells, max(seconds) AS longest_seconds
FROM spells
GROUP BY exposure_date, room_id, code
