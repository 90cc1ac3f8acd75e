-- Stock-item names held by two or more distinct stock-item keys.
WITH s AS (
    SELECT regexp_replace(sku_label, '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS n, regexp_replace(sku_ref, '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS k FROM skus
)
SELECT n AS sku_name, count(DISTINCT k) AS keys, list_sort(list(DISTINCT k)) AS sku_keys
FROM s
WHERE n <> ''
GROUP BY n
HAVING count(DISTINCT k) >= 2
