SELECT object_key, sha256(s.body) AS source_sha256, sha256(c.body) AS copy_sha256,
       CASE WHEN c.bucket_name IS NULL THEN 'missing'
            WHEN s.bucket_name IS NULL THEN 'extra'
            WHEN s.size_bytes <> c.size_bytes THEN 'size_differs'
            WHEN s.body IS NULL OR c.body IS NULL THEN 'unverified'
            WHEN s.body <> c.body THEN 'checksum_differs'
            ELSE 'ok' END AS verdict,
       c.content_md5 = to_base64(unhex(md5(c.body))) AS store_md5_ok
FROM (SELECT * FROM stored_objects WHERE bucket_name = 'reports') AS s
FULL JOIN (SELECT * FROM stored_objects WHERE bucket_name = 'remote') AS c USING (object_key)
