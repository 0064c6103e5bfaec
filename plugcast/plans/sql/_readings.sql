-- Canonical readings of telemetry_raw (one per valid msg_seq) and the cleaned
-- readings (one per asset and instant, latest _seq), as the ingest job defines them.
WITH msgs AS (
  SELECT * EXCLUDE (_k) FROM (
    SELECT *, row_number() OVER (PARTITION BY msg_seq) AS _k FROM telemetry_raw) WHERE _k = 1
),
normalised AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
        THEN timestamp
      WHEN regexp_full_match(timestamp, '\d{8}T\d{6}Z?')
        THEN regexp_replace(timestamp, '^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})(Z?)$', '\1-\2-\3T\4:\5:\6\7')
    END AS _iso
  FROM msgs
),
fields AS (
  SELECT *,
    regexp_extract(_iso, '^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?$',
                   ['y', 'mo', 'd', 'h', 'mi', 's', 'f', 'z']) AS _p
  FROM normalised
),
instants AS (
  SELECT *,
    CASE WHEN _iso IS NOT NULL
          AND _p.h::INT <= 23 AND _p.mi::INT <= 59 AND _p.s::INT <= 59
          AND (length(_p.z) < 6 OR (substr(_p.z, 2, 2)::INT <= 23 AND substr(_p.z, 5, 2)::INT <= 59))
      THEN (try_strptime(_p.y || '-' || _p.mo || '-' || _p.d || ' ' || _p.h || ':' || _p.mi || ':' || _p.s
                         || '.' || rpad(_p.f, 6, '0'), '%Y-%m-%d %H:%M:%S.%f')
            - CASE WHEN length(_p.z) = 6
                   THEN (CASE WHEN substr(_p.z, 1, 1) = '-' THEN -1 ELSE 1 END)
                        * (substr(_p.z, 2, 2)::INT * 60 + substr(_p.z, 5, 2)::INT) * INTERVAL 1 MINUTE
                   ELSE INTERVAL 0 MINUTE END)
    END AS _local_utc
  FROM fields
),
classified AS (
  SELECT msg_seq, vehicle_id, timestamp AS timestamp_text, plugged_in, soc_percent, received_at,
         (_local_utc AT TIME ZONE 'UTC') AS _instant,
         CASE WHEN vehicle_id IS NULL THEN 'null_vehicle_id'
              WHEN _local_utc IS NULL THEN 'bad_timestamp' END AS reason
  FROM instants
),
readings AS (
  SELECT vehicle_id AS asset_id, _instant AS timestamp, plugged_in::INT AS is_plugged_in,
         CASE WHEN isnan(soc_percent) THEN NULL ELSE soc_percent END AS soc,
         msg_seq AS _seq, received_at
  FROM classified WHERE reason IS NULL
),
clean AS (
  SELECT * EXCLUDE (_k) FROM (
    SELECT *, row_number() OVER (PARTITION BY asset_id, timestamp ORDER BY _seq DESC) AS _k
    FROM readings) WHERE _k = 1
)
