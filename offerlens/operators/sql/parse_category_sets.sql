-- Index set text read back: quoted items, distinct, sorted.
SELECT offer_id,
       CASE WHEN categories IS NULL THEN NULL ELSE list_sort(list_distinct(list_transform(regexp_extract_all(categories, '''[^'']*''|"[^"]*"'), lambda x: x[2:-2]))) END AS categories
FROM index_snapshot
