-- Export cells the order jobs cannot read: integer cells that fail the integer rule,
-- money cells that are not decimal numbers. Blank cells are never listed.
SELECT src_file, src_row, 'quantity' AS column, CASE WHEN regexp_replace(coalesce(quantity, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(quantity, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM (SELECT DISTINCT ON (src_file, src_row) * FROM eleven_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '')
WHERE CASE WHEN regexp_replace(coalesce(quantity, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(quantity, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '' AND NOT regexp_full_match(replace(CASE WHEN regexp_replace(coalesce(quantity, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(quantity, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, ',', ''), '[+-]?[0-9]+([.]0+)?')
UNION ALL
SELECT src_file, src_row, 'seller_base_discount' AS column, CASE WHEN regexp_replace(coalesce(seller_base_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(seller_base_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM (SELECT DISTINCT ON (src_file, src_row) * FROM eleven_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '')
WHERE CASE WHEN regexp_replace(coalesce(seller_base_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(seller_base_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '' AND NOT regexp_full_match(replace(CASE WHEN regexp_replace(coalesce(seller_base_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(seller_base_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, ',', ''), '[+-]?[0-9]+([.]0+)?')
UNION ALL
SELECT src_file, src_row, 'seller_extra_discount' AS column, CASE WHEN regexp_replace(coalesce(seller_extra_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(seller_extra_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM (SELECT DISTINCT ON (src_file, src_row) * FROM eleven_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '')
WHERE CASE WHEN regexp_replace(coalesce(seller_extra_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(seller_extra_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '' AND NOT regexp_full_match(replace(CASE WHEN regexp_replace(coalesce(seller_extra_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(seller_extra_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, ',', ''), '[+-]?[0-9]+([.]0+)?')
UNION ALL
SELECT src_file, src_row, 'order_amount' AS column, CASE WHEN regexp_replace(coalesce(order_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM (SELECT DISTINCT ON (src_file, src_row) * FROM eleven_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '')
WHERE CASE WHEN regexp_replace(coalesce(order_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '' AND NOT regexp_full_match(replace(CASE WHEN regexp_replace(coalesce(order_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, ',', ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
UNION ALL
SELECT src_file, src_row, 'service_fee' AS column, CASE WHEN regexp_replace(coalesce(service_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(service_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM (SELECT DISTINCT ON (src_file, src_row) * FROM eleven_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '')
WHERE CASE WHEN regexp_replace(coalesce(service_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(service_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '' AND NOT regexp_full_match(replace(CASE WHEN regexp_replace(coalesce(service_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(service_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, ',', ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
UNION ALL
SELECT src_file, src_row, 'settlement_amount' AS column, CASE WHEN regexp_replace(coalesce(settlement_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(settlement_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM (SELECT DISTINCT ON (src_file, src_row) * FROM eleven_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '')
WHERE CASE WHEN regexp_replace(coalesce(settlement_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(settlement_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '' AND NOT regexp_full_match(replace(CASE WHEN regexp_replace(coalesce(settlement_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(settlement_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, ',', ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
UNION ALL
SELECT src_file, src_row, 'shipping_fee' AS column, CASE WHEN regexp_replace(coalesce(shipping_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(shipping_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM (SELECT DISTINCT ON (src_file, src_row) * FROM eleven_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '')
WHERE CASE WHEN regexp_replace(coalesce(shipping_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(shipping_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '' AND NOT regexp_full_match(replace(CASE WHEN regexp_replace(coalesce(shipping_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(shipping_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, ',', ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
UNION ALL
SELECT src_file, src_row, 'quantity' AS column, CASE WHEN regexp_replace(coalesce(quantity, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(quantity, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM (SELECT DISTINCT ON (src_file, src_row) * FROM naver_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '')
WHERE CASE WHEN regexp_replace(coalesce(quantity, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(quantity, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '' AND NOT regexp_full_match(replace(CASE WHEN regexp_replace(coalesce(quantity, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(quantity, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, ',', ''), '[+-]?[0-9]+([.]0+)?')
UNION ALL
SELECT src_file, src_row, 'product_price' AS column, CASE WHEN regexp_replace(coalesce(product_price, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(product_price, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM (SELECT DISTINCT ON (src_file, src_row) * FROM naver_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '')
WHERE CASE WHEN regexp_replace(coalesce(product_price, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(product_price, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '' AND NOT regexp_full_match(replace(CASE WHEN regexp_replace(coalesce(product_price, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(product_price, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, ',', ''), '[+-]?[0-9]+([.]0+)?')
UNION ALL
SELECT src_file, src_row, 'option_price' AS column, CASE WHEN regexp_replace(coalesce(option_price, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(option_price, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM (SELECT DISTINCT ON (src_file, src_row) * FROM naver_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '')
WHERE CASE WHEN regexp_replace(coalesce(option_price, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(option_price, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '' AND NOT regexp_full_match(replace(CASE WHEN regexp_replace(coalesce(option_price, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(option_price, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, ',', ''), '[+-]?[0-9]+([.]0+)?')
UNION ALL
SELECT src_file, src_row, 'pay_order_fee' AS column, CASE WHEN regexp_replace(coalesce(pay_order_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(pay_order_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM (SELECT DISTINCT ON (src_file, src_row) * FROM naver_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '')
WHERE CASE WHEN regexp_replace(coalesce(pay_order_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(pay_order_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '' AND NOT regexp_full_match(replace(CASE WHEN regexp_replace(coalesce(pay_order_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(pay_order_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, ',', ''), '[+-]?[0-9]+([.]0+)?')
UNION ALL
SELECT src_file, src_row, 'sales_link_fee' AS column, CASE WHEN regexp_replace(coalesce(sales_link_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(sales_link_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM (SELECT DISTINCT ON (src_file, src_row) * FROM naver_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '')
WHERE CASE WHEN regexp_replace(coalesce(sales_link_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(sales_link_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '' AND NOT regexp_full_match(replace(CASE WHEN regexp_replace(coalesce(sales_link_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(sales_link_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, ',', ''), '[+-]?[0-9]+([.]0+)?')
UNION ALL
SELECT src_file, src_row, 'settlement_amount' AS column, CASE WHEN regexp_replace(coalesce(settlement_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(settlement_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM (SELECT DISTINCT ON (src_file, src_row) * FROM naver_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '')
WHERE CASE WHEN regexp_replace(coalesce(settlement_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(settlement_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '' AND NOT regexp_full_match(replace(CASE WHEN regexp_replace(coalesce(settlement_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(settlement_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, ',', ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
UNION ALL
SELECT src_file, src_row, 'shipping_fee' AS column, CASE WHEN regexp_replace(coalesce(shipping_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(shipping_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM (SELECT DISTINCT ON (src_file, src_row) * FROM naver_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '')
WHERE CASE WHEN regexp_replace(coalesce(shipping_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(shipping_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '' AND NOT regexp_full_match(replace(CASE WHEN regexp_replace(coalesce(shipping_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(shipping_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, ',', ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
UNION ALL
SELECT src_file, src_row, 'quantity' AS column, CASE WHEN regexp_replace(coalesce(quantity, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(quantity, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM (SELECT DISTINCT ON (src_file, src_row) * FROM coupang_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '')
WHERE CASE WHEN regexp_replace(coalesce(quantity, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(quantity, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '' AND NOT regexp_full_match(replace(CASE WHEN regexp_replace(coalesce(quantity, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(quantity, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, ',', ''), '[+-]?[0-9]+([.]0+)?')
UNION ALL
SELECT src_file, src_row, 'paid_amount' AS column, CASE WHEN regexp_replace(coalesce(paid_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(paid_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM (SELECT DISTINCT ON (src_file, src_row) * FROM coupang_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '')
WHERE CASE WHEN regexp_replace(coalesce(paid_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(paid_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '' AND NOT regexp_full_match(replace(CASE WHEN regexp_replace(coalesce(paid_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(paid_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, ',', ''), '[+-]?[0-9]+([.]0+)?')
UNION ALL
SELECT src_file, src_row, 'shipping_fee' AS column, CASE WHEN regexp_replace(coalesce(shipping_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(shipping_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM (SELECT DISTINCT ON (src_file, src_row) * FROM coupang_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '')
WHERE CASE WHEN regexp_replace(coalesce(shipping_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(shipping_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '' AND NOT regexp_full_match(replace(CASE WHEN regexp_replace(coalesce(shipping_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(shipping_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, ',', ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
UNION ALL
SELECT src_file, src_row, 'quantity' AS column, CASE WHEN regexp_replace(coalesce(quantity, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(quantity, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM (SELECT DISTINCT ON (src_file, src_row) * FROM always_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '')
WHERE CASE WHEN regexp_replace(coalesce(quantity, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(quantity, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '' AND NOT regexp_full_match(replace(CASE WHEN regexp_replace(coalesce(quantity, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(quantity, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, ',', ''), '[+-]?[0-9]+([.]0+)?')
UNION ALL
SELECT src_file, src_row, 'platform_coupon_discount' AS column, CASE WHEN regexp_replace(coalesce(platform_coupon_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(platform_coupon_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM (SELECT DISTINCT ON (src_file, src_row) * FROM always_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '')
WHERE CASE WHEN regexp_replace(coalesce(platform_coupon_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(platform_coupon_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '' AND NOT regexp_full_match(replace(CASE WHEN regexp_replace(coalesce(platform_coupon_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(platform_coupon_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, ',', ''), '[+-]?[0-9]+([.]0+)?')
UNION ALL
SELECT src_file, src_row, 'seller_coupon_discount' AS column, CASE WHEN regexp_replace(coalesce(seller_coupon_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(seller_coupon_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM (SELECT DISTINCT ON (src_file, src_row) * FROM always_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '')
WHERE CASE WHEN regexp_replace(coalesce(seller_coupon_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(seller_coupon_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '' AND NOT regexp_full_match(replace(CASE WHEN regexp_replace(coalesce(seller_coupon_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(seller_coupon_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, ',', ''), '[+-]?[0-9]+([.]0+)?')
UNION ALL
SELECT src_file, src_row, 'product_price' AS column, CASE WHEN regexp_replace(coalesce(product_price, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(product_price, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM (SELECT DISTINCT ON (src_file, src_row) * FROM always_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '')
WHERE CASE WHEN regexp_replace(coalesce(product_price, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(product_price, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '' AND NOT regexp_full_match(replace(CASE WHEN regexp_replace(coalesce(product_price, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(product_price, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, ',', ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
UNION ALL
SELECT src_file, src_row, 'settlement_base_amount' AS column, CASE WHEN regexp_replace(coalesce(settlement_base_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(settlement_base_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM (SELECT DISTINCT ON (src_file, src_row) * FROM always_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '')
WHERE CASE WHEN regexp_replace(coalesce(settlement_base_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(settlement_base_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '' AND NOT regexp_full_match(replace(CASE WHEN regexp_replace(coalesce(settlement_base_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(settlement_base_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, ',', ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
UNION ALL
SELECT src_file, src_row, 'shipping_fee' AS column, CASE WHEN regexp_replace(coalesce(shipping_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(shipping_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM (SELECT DISTINCT ON (src_file, src_row) * FROM always_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '')
WHERE CASE WHEN regexp_replace(coalesce(shipping_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(shipping_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '' AND NOT regexp_full_match(replace(CASE WHEN regexp_replace(coalesce(shipping_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(shipping_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, ',', ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
UNION ALL
SELECT src_file, src_row, 'quantity' AS column, CASE WHEN regexp_replace(coalesce(quantity, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(quantity, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM (SELECT DISTINCT ON (src_file, src_row) * FROM auction_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '')
WHERE CASE WHEN regexp_replace(coalesce(quantity, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(quantity, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '' AND NOT regexp_full_match(replace(CASE WHEN regexp_replace(coalesce(quantity, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(quantity, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, ',', ''), '[+-]?[0-9]+([.]0+)?')
UNION ALL
SELECT src_file, src_row, 'seller_coupon_discount' AS column, CASE WHEN regexp_replace(coalesce(seller_coupon_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(seller_coupon_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM (SELECT DISTINCT ON (src_file, src_row) * FROM auction_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '')
WHERE CASE WHEN regexp_replace(coalesce(seller_coupon_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(seller_coupon_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '' AND NOT regexp_full_match(replace(CASE WHEN regexp_replace(coalesce(seller_coupon_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(seller_coupon_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, ',', ''), '[+-]?[0-9]+([.]0+)?')
UNION ALL
SELECT src_file, src_row, 'buyer_coupon_amount' AS column, CASE WHEN regexp_replace(coalesce(buyer_coupon_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(buyer_coupon_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM (SELECT DISTINCT ON (src_file, src_row) * FROM auction_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '')
WHERE CASE WHEN regexp_replace(coalesce(buyer_coupon_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(buyer_coupon_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '' AND NOT regexp_full_match(replace(CASE WHEN regexp_replace(coalesce(buyer_coupon_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(buyer_coupon_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, ',', ''), '[+-]?[0-9]+([.]0+)?')
UNION ALL
SELECT src_file, src_row, 'member_discount' AS column, CASE WHEN regexp_replace(coalesce(member_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(member_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM (SELECT DISTINCT ON (src_file, src_row) * FROM auction_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '')
WHERE CASE WHEN regexp_replace(coalesce(member_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(member_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '' AND NOT regexp_full_match(replace(CASE WHEN regexp_replace(coalesce(member_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(member_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, ',', ''), '[+-]?[0-9]+([.]0+)?')
UNION ALL
SELECT src_file, src_row, 'sale_amount' AS column, CASE WHEN regexp_replace(coalesce(sale_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(sale_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM (SELECT DISTINCT ON (src_file, src_row) * FROM auction_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '')
WHERE CASE WHEN regexp_replace(coalesce(sale_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(sale_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '' AND NOT regexp_full_match(replace(CASE WHEN regexp_replace(coalesce(sale_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(sale_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, ',', ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
UNION ALL
SELECT src_file, src_row, 'service_fee' AS column, CASE WHEN regexp_replace(coalesce(service_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(service_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM (SELECT DISTINCT ON (src_file, src_row) * FROM auction_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '')
WHERE CASE WHEN regexp_replace(coalesce(service_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(service_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '' AND NOT regexp_full_match(replace(CASE WHEN regexp_replace(coalesce(service_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(service_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, ',', ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
UNION ALL
SELECT src_file, src_row, 'settlement_amount' AS column, CASE WHEN regexp_replace(coalesce(settlement_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(settlement_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM (SELECT DISTINCT ON (src_file, src_row) * FROM auction_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '')
WHERE CASE WHEN regexp_replace(coalesce(settlement_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(settlement_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '' AND NOT regexp_full_match(replace(CASE WHEN regexp_replace(coalesce(settlement_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(settlement_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, ',', ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
UNION ALL
SELECT src_file, src_row, 'shipping_fee' AS column, CASE WHEN regexp_replace(coalesce(shipping_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(shipping_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM (SELECT DISTINCT ON (src_file, src_row) * FROM auction_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '')
WHERE CASE WHEN regexp_replace(coalesce(shipping_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(shipping_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> '' AND NOT regexp_full_match(replace(CASE WHEN regexp_replace(coalesce(shipping_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(shipping_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END, ',', ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
