WITH frames AS (
    SELECT DISTINCT seq, head.spacecraft AS spacecraft, head.source AS source, head.time AS time
    FROM tracking_frames
    WHERE head.transfer_type IS DISTINCT FROM 2
      AND head.spacecraft IS NOT NULL AND head.source IS NOT NULL AND head.time IS NOT NULL
), marked AS (
    SELECT *, coalesce(time - lag(time) OVER pair > INTERVAL 5 MINUTE, true)::int AS begins
    FROM frames
    WINDOW pair AS (PARTITION BY spacecraft, source ORDER BY time, seq)
), numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY spacecraft, source ORDER BY time, seq) AS contact
    FROM marked
)
SELECT spacecraft, source, min(time) AS start_time, max(time) AS end_time, count(*) AS frames
FROM numbered
GROUP BY spacecraft, source, contact
