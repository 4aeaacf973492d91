-- One row per record: 'payload_type' unless the payload is raw data.
WITH f AS (SELECT * FROM tracking_frames QUALIFY row_number() OVER (PARTITION BY seq) = 1)
SELECT seq, CASE WHEN payload_type IS DISTINCT FROM 'ttc.RawData' THEN 'payload_type' END AS reject_reason
FROM f
