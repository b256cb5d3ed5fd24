-- The words of each document that lie in a window of the benchmark, by searching for every window.
WITH worded AS (
    SELECT is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL
          SELECT true, item_id, text FROM benchmark)
), lengths AS (
    SELECT DISTINCT least(len(words), 13) AS length FROM worded WHERE is_item AND len(words) > 0
), passages AS (
    SELECT is_item, id, length,
           unnest(range(1, len(words) - length + 2)) AS start,
           unnest([array_to_string(words[i:i + length - 1], ' ')
                   FOR i IN range(1, len(words) - length + 2)]) AS passage
    FROM worded JOIN lengths ON NOT is_item OR length = least(len(words), 13)
), hits AS (
    SELECT d.id,
           len(list_distinct(flatten(list(range(d.start, d.start + d.length))))) AS covered,
           list_sort(list_distinct(list(CAST(i.id AS VARCHAR)))) AS items
    FROM passages d JOIN passages i USING (passage)
    WHERE i.is_item AND NOT d.is_item
    GROUP BY d.id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(covered, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE NOT is_item
