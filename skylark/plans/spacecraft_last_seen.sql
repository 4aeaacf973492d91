-- Latest frame time and station per spacecraft over tracking and telemetry frames.
WITH t AS (SELECT * FROM tracking_frames QUALIFY row_number() OVER (PARTITION BY seq) = 1),
m AS (SELECT * FROM telemetry_frames QUALIFY row_number() OVER (PARTITION BY seq) = 1),
u AS (SELECT head.spacecraft AS spacecraft, head.time AS time, head.source AS source, seq, 1 AS rank FROM t
      UNION ALL SELECT head.spacecraft, head.time, head.source, seq, 0 FROM m)
SELECT spacecraft, timezone('UTC', arg_max_null(time, (time, seq, rank))) AS last_time,
       arg_max_null(source, (time, seq, rank)) AS last_source, count(*) AS frames
FROM u WHERE spacecraft IS NOT NULL AND time IS NOT NULL GROUP BY spacecraft
