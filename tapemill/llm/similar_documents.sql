-- Each document's 3-word shingles, the least id that links of 90 percent similarity lead to, and its number of links.
WITH RECURSIVE split AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
  FROM documents),
words AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
shingles AS (
  SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text) AS shingle
  FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY place)
  QUALIFY place <= greatest(n - 2, 1)),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (
  SELECT a.doc_id, b.doc_id AS other, count(*) AS common
  FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL),
links AS (
  SELECT s.doc_id, s.other FROM shared s JOIN sizes a ON a.doc_id = s.doc_id JOIN sizes b ON b.doc_id = s.other
  WHERE 100 * common >= 90 * (a.n_shingles + b.n_shingles - common)),
reach AS (
  SELECT doc_id, doc_id AS reached FROM documents
  UNION SELECT r.doc_id, l.other FROM reach r JOIN links l ON l.doc_id = r.reached)
SELECT doc_id, n_shingles,
  (SELECT min(reached) FROM reach r WHERE r.doc_id = s.doc_id) AS component_id,
  (SELECT count(*) FROM links l WHERE l.doc_id = s.doc_id) AS n_links
FROM sizes s
