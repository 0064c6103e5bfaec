, base AS (
  SELECT *, coalesce((epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w)) / 60000000.0 > 240, false) AS gap_flag,
         count(*) OVER (PARTITION BY asset_id) AS n
  FROM readings WINDOW w AS (PARTITION BY asset_id ORDER BY timestamp, _seq)
),
seg AS (
  SELECT *, sum(gap_flag::INT) OVER (PARTITION BY asset_id ORDER BY timestamp, _seq
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS segment_id
  FROM base WHERE n >= 20
),
lk AS (
  SELECT asset_id, timestamp, _seq, segment_id, gap_flag, soc,
         lag(soc, 1) OVER w AS s1, lag(segment_id, 1) OVER w AS g1,
         lag(soc, 2) OVER w AS s2, lag(segment_id, 2) OVER w AS g2,
         lag(soc, 3) OVER w AS s3, lag(segment_id, 3) OVER w AS g3,
         lead(is_plugged_in, 4) OVER w AS pf, lead(soc, 4) OVER w AS sf, lead(segment_id, 4) OVER w AS gf
  FROM seg WINDOW w AS (PARTITION BY asset_id ORDER BY timestamp, _seq)
)
SELECT asset_id, timestamp, _seq, segment_id,
       CASE WHEN gap_flag THEN NULL ELSE soc - s1 END AS soc_delta,
       CASE WHEN g1 = segment_id THEN s1 END AS soc_lag_1,
       CASE WHEN g2 = segment_id THEN s2 END AS soc_lag_2,
       CASE WHEN g3 = segment_id THEN s3 END AS soc_lag_3,
       CASE WHEN gf = segment_id THEN pf END AS plug_future,
       CASE WHEN gf = segment_id THEN sf END AS soc_future,
       100.0 - CASE WHEN gf = segment_id THEN sf END AS energy_to_full_future
FROM lk
