-- Commands, heartbeats and link delays.
WITH f AS (SELECT * FROM uplink_frames QUALIFY row_number() OVER (PARTITION BY seq) = 1)
SELECT seq, CASE head.type WHEN 1 THEN 'command' WHEN 2 THEN 'heartbeat' ELSE 'link_delay' END AS kind,
       CASE WHEN head.type = 1 THEN NULL ELSE 1 END::INT AS fixed_protocol
FROM f WHERE head.type IN (1, 2, 3)
