-- Every app log delivery with the day folder of its own timestamp, or the error bucket.
WITH typed AS (
  SELECT msg_offset, value,
         CASE WHEN value IS NULL OR NOT json_valid(value) THEN NULL
              WHEN json_type(value) <> 'OBJECT' THEN NULL
              ELSE json_type(CAST(value AS JSON)->'ts') END AS ts_type,
         CASE WHEN value IS NOT NULL AND json_valid(value) THEN CAST(value AS JSON)->>'ts' END AS ts_text,
         CASE WHEN value IS NOT NULL AND json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_obj
  FROM app_log
), ms AS (
  SELECT *, CASE WHEN NOT is_obj THEN NULL
                 WHEN ts_type IS NULL OR ts_type = 'NULL' THEN 0.0
                 WHEN ts_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(ts_text AS DOUBLE) END AS t
  FROM typed
)
SELECT msg_offset,
       CASE WHEN t IS NULL THEN 'error_bucket'
            ELSE 'day=' || strftime(DATE '1970-01-01' + CAST(floor(((CASE WHEN t < 10000000000 THEN t * 1000 ELSE t END)
                                                               + 28800000) / 86400000) AS INTEGER), '%Y%m%d') END AS bucket,
       value
FROM ms
