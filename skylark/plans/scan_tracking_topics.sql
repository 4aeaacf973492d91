-- Records of the three tracking input topics.
WITH f AS (SELECT * FROM tracking_frames QUALIFY row_number() OVER (PARTITION BY seq) = 1)
SELECT seq, topic FROM f WHERE topic IN ('tt_raw_actual', 'tt_raw_delay', 'tt_raw_simulate')
