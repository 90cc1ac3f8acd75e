-- Option ids listed on two or more catalogue rows; the lowest row's key is the one lookups use.
WITH p AS (
    SELECT sheet_row,
           regexp_replace(option_code, '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS option_id,
           regexp_replace(option_ref, '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS k
    FROM product_options
)
SELECT option_id,
       count(*) AS rows,
       arg_min(k, sheet_row) AS used_key,
       list(k ORDER BY sheet_row)[2:] AS other_keys
FROM p
GROUP BY option_id
HAVING count(*) >= 2
