-- Normalised stock-item names, keeping Hangul syllables.
SELECT sheet_row, regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(coalesce(sku_label, '')), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g'), '[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+', ' ', 'g'), '[^a-z0-9\x{ac00}-\x{d7a3}\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]', '', 'g'), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS clean_name
FROM skus
