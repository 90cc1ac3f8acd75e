-- Rows at each stored sheet's maximum record time (text compare), ties kept.
WITH d AS (
    SELECT sheet_row, regexp_replace(logged_at, '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS t FROM delivery_sheet
), o AS (
    SELECT sheet_row, regexp_replace(logged_at, '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS t FROM order_sheet
)
SELECT 'delivery_sheet' AS sheet, sheet_row, strptime(t, '%Y-%m-%d %H:%M:%S') AS recorded_at
FROM d WHERE t = (SELECT max(t) FROM d)
UNION ALL
SELECT 'order_sheet' AS sheet, sheet_row, strptime(t, '%Y-%m-%d %H:%M:%S') AS recorded_at
FROM o WHERE t = (SELECT max(t) FROM o)
