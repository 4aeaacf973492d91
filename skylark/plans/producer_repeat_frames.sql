-- Frames sent more than once: equal header and payload under different records.
WITH f AS (SELECT * FROM tracking_frames QUALIFY row_number() OVER (PARTITION BY seq) = 1)
SELECT min(seq) AS first_seq, count(*) AS copies
FROM f GROUP BY head.spacecraft, head.source, head.destination, head.type, head.flag, head.transfer_type, head.time, payload
HAVING count(*) > 1
