-- Per record: output topic, record key, reject reason, and whether it decodes.
WITH f AS (SELECT * FROM tracking_frames QUALIFY row_number() OVER (PARTITION BY seq) = 1)
SELECT seq, CASE WHEN head.transfer_type = 2 THEN 'simulate_' ELSE '' END ||
  CASE WHEN head.type = 1050113 THEN 'WCDistance' WHEN head.type = 1050115 THEN 'WCSpeed'
       WHEN head.type = 1050117 THEN 'WCAngle' ELSE 'WCError' END AS out_topic, CAST(head.source AS VARCHAR) || '_' || CAST(head.spacecraft AS VARCHAR) || CAST(head.flag AS VARCHAR) AS record_key, CASE WHEN payload_type IS DISTINCT FROM 'ttc.RawData' THEN 'payload_type'
       WHEN head.type IN (1050113, 1050115, 1050117) AND NOT coalesce((head.type = 1050113 AND octet_length(payload) >= 24)      OR (head.type = 1050115 AND (octet_length(payload) = 16 OR octet_length(payload) >= 20))      OR (head.type = 1050117 AND octet_length(payload) >= 23), false) THEN 'too_short' END AS reject_reason,
       coalesce(payload_type = 'ttc.RawData' AND ((head.type = 1050113 AND octet_length(payload) >= 24)      OR (head.type = 1050115 AND (octet_length(payload) = 16 OR octet_length(payload) >= 20))      OR (head.type = 1050117 AND octet_length(payload) >= 23)), false) AS decoded
FROM f
