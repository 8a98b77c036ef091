WITH split AS (
  SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
  SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), runs AS (
  SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place
                                        ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS run
  FROM placed
), judged AS (
  SELECT doc_id, word, place, place + 34 <= n_words AND count(*) OVER (PARTITION BY run) > 1 AS opens_repeat FROM runs
), covered AS (
  SELECT *, bool_or(opens_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
