, days AS (SELECT received_at::DATE AS day, count(*) AS n, count(DISTINCT msg_seq) AS messages FROM telemetry_raw GROUP BY 1),
rejects AS (SELECT received_at::DATE AS day, count(reason) AS n FROM classified GROUP BY 1),
marked AS (SELECT *, row_number() OVER (PARTITION BY asset_id, timestamp ORDER BY _seq) > 1 AS again FROM readings),
found AS (
  SELECT received_at::DATE AS day, count(*) FILTER (again) AS resent, count(*) FILTER (soc IS NULL) AS missing_soc,
         count(*) FILTER (soc NOT BETWEEN 5 AND 100) AS impossible_soc,
         count(*) FILTER (is_plugged_in IS NULL) AS missing_plug,
         count(*) FILTER (received_at > timestamp + INTERVAL 48 HOUR) AS late
  FROM marked GROUP BY 1
)
SELECT d.day, messages, d.n - messages AS redelivered, r.n AS rejected, coalesce(resent, 0) AS resent,
       coalesce(missing_soc, 0) AS missing_soc, coalesce(impossible_soc, 0) AS impossible_soc,
       coalesce(missing_plug, 0) AS missing_plug, coalesce(late, 0) AS late
FROM days d JOIN rejects r USING (day) LEFT JOIN found f USING (day)
