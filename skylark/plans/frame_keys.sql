-- Record key: source, '_', spacecraft and flag in decimal.
WITH f AS (SELECT * FROM tracking_frames QUALIFY row_number() OVER (PARTITION BY seq) = 1)
SELECT seq, CAST(head.source AS VARCHAR) || '_' || CAST(head.spacecraft AS VARCHAR) || CAST(head.flag AS VARCHAR) AS record_key
FROM f
