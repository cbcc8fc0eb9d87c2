-- The words that no 13-word run of an earlier document covers, and the longest of 13, 26, 52, ... words that recurs.
WITH RECURSIVE split AS (
  SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
runs AS (
  SELECT *, if(place + 12 <= n, string_agg(word, ' ') OVER ahead, NULL) AS run
  FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
judged AS (SELECT *, run IS NOT NULL AND min(doc_id) OVER (PARTITION BY run) < doc_id AS seen FROM runs),
covered AS (SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged),
repeats AS (
  SELECT doc_id, place, 13::BIGINT AS size, md5(run) AS name FROM runs WHERE run IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY run) > 1
  UNION ALL
  SELECT a.doc_id, a.place, 2 * a.size, md5(a.name || b.name)
  FROM repeats a JOIN repeats b ON b.doc_id = a.doc_id AND b.place = a.place + a.size
  QUALIFY count(*) OVER (PARTITION BY a.name, b.name) > 1)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
  sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256,
  (SELECT coalesce(max(size), 0) FROM repeats r WHERE r.doc_id = d.doc_id) AS longest_repeat
FROM documents d LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
