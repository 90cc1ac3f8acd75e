-- Normalised stock-item names, ASCII only.
SELECT sheet_row, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(coalesce(sku_label, '')), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+', ' ', 'g'), '[^\x{00}-\x{7f}]', '', 'g'), '[^a-z0-9\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]', '', 'g'), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS clean_name
FROM skus
