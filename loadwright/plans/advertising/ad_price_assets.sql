SELECT p_partkey AS asset_id, coalesce(p_brand, 'Unknown') AS asset_set,
       coalesce(p_name, '') AS name, coalesce(p_type, '') AS text,
       'TEXT' AS asset_type, 'IMAGE_JPEG' AS mime_type, 'USD' AS currency_code,
       coalesce(TRY_CAST(TRY_CAST(CAST(p_retailprice AS VARCHAR) AS DECIMAL(28, 6)) * 1000000 AS BIGINT), 0)
         AS amount_micros,
       count(*) OVER (PARTITION BY coalesce(p_brand, 'Unknown')) AS set_size
FROM part
