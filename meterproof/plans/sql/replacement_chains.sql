WITH RECURSIVE predecessors AS (
    SELECT mtr_number,
           min(replaces_mtr_number) FILTER (replaces_mtr_number IN (SELECT mtr_number FROM meter_master)) AS predecessor
    FROM meter_master WHERE mtr_number IS NOT NULL GROUP BY ALL
),
descendants AS (
    SELECT mtr_number, mtr_number AS first_meter, 0::BIGINT AS hops FROM predecessors WHERE predecessor IS NULL
    UNION ALL
    SELECT p.mtr_number, d.first_meter, d.hops + 1 FROM predecessors p JOIN descendants d ON p.predecessor = d.mtr_number
)
SELECT mtr_number, first_meter, hops, hops IS NULL AS looped
FROM predecessors LEFT JOIN descendants USING (mtr_number)
