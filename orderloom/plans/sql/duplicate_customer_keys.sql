-- Customer keys held by two or more customer-sheet rows.
WITH c AS (
    SELECT sheet_row,
           regexp_replace(cust_key, '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS k,
           regexp_replace(cust_name, '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS n
    FROM customer_sheet
)
SELECT k AS customer_key, count(*) AS rows, min(sheet_row) AS first_sheet_row, count(DISTINCT n) AS names
FROM c
GROUP BY k
HAVING count(*) >= 2
