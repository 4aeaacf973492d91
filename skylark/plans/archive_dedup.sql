-- How many archived rows share each seq, per stream table.
SELECT 'tracking_frames' AS table_name, seq, count(*) AS copies FROM tracking_frames GROUP BY seq
UNION ALL SELECT 'telemetry_frames', seq, count(*) FROM telemetry_frames GROUP BY seq
UNION ALL SELECT 'inbound_packets', seq, count(*) FROM inbound_packets GROUP BY seq
UNION ALL SELECT 'uplink_frames', seq, count(*) FROM uplink_frames GROUP BY seq
UNION ALL SELECT 'prediction_replies', seq, count(*) FROM prediction_replies GROUP BY seq
