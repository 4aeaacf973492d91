-- Output topic by data type, simulated traffic prefixed.
WITH f AS (SELECT * FROM tracking_frames QUALIFY row_number() OVER (PARTITION BY seq) = 1)
SELECT seq,
  CASE WHEN head.transfer_type = 2 THEN 'simulate_' ELSE '' END ||
  CASE WHEN head.type = 1050113 THEN 'WCDistance' WHEN head.type = 1050115 THEN 'WCSpeed'
       WHEN head.type = 1050117 THEN 'WCAngle' ELSE 'WCError' END AS out_topic
FROM f
