-- Catalogue options with no stock-item link, or whose links reach no named stock item.
WITH o AS (
    SELECT DISTINCT regexp_replace(option_ref, '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS k FROM product_options
), l AS (
    SELECT regexp_replace(option_ref, '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS k, regexp_replace(sku_ref, '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS s FROM option_skus
), n AS (
    SELECT DISTINCT regexp_replace(sku_ref, '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS s
    FROM skus
    WHERE regexp_replace(sku_label, '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') NOT IN ('', 'nan')
), per AS (
    SELECT l.k, count(*) AS links, bool_or(n.s IS NOT NULL) AS named
    FROM l LEFT JOIN n ON l.s = n.s
    GROUP BY l.k
)
SELECT o.k AS option_key,
       CASE WHEN per.k IS NULL THEN 'no_link' ELSE 'no_named_sku' END AS reason,
       coalesce(per.links, 0) AS links
FROM o LEFT JOIN per ON o.k = per.k
WHERE per.k IS NULL OR NOT per.named
