-- Result topic by transfer type; anything else goes to the simulated topic.
WITH f AS (SELECT * FROM telemetry_frames QUALIFY row_number() OVER (PARTITION BY seq) = 1)
SELECT seq, CASE WHEN head.transfer_type = 0 THEN 'tm_result_actual' WHEN head.transfer_type = 1 THEN 'tm_result_delay'
                 ELSE 'tm_result_simulate' END AS out_topic
FROM f
