-- Every distinct amount or quantity text the order jobs read, with its integer reading.
WITH cells AS (
SELECT CASE WHEN regexp_replace(coalesce(quantity, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(quantity, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM eleven_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> ''
UNION
SELECT CASE WHEN regexp_replace(coalesce(shipping_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(shipping_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM eleven_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> ''
UNION
SELECT CASE WHEN regexp_replace(coalesce(order_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM eleven_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> ''
UNION
SELECT CASE WHEN regexp_replace(coalesce(seller_base_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(seller_base_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM eleven_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> ''
UNION
SELECT CASE WHEN regexp_replace(coalesce(seller_extra_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(seller_extra_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM eleven_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> ''
UNION
SELECT CASE WHEN regexp_replace(coalesce(service_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(service_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM eleven_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> ''
UNION
SELECT CASE WHEN regexp_replace(coalesce(settlement_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(settlement_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM eleven_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> ''
UNION
SELECT CASE WHEN regexp_replace(coalesce(quantity, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(quantity, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM naver_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> ''
UNION
SELECT CASE WHEN regexp_replace(coalesce(shipping_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(shipping_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM naver_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> ''
UNION
SELECT CASE WHEN regexp_replace(coalesce(product_price, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(product_price, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM naver_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> ''
UNION
SELECT CASE WHEN regexp_replace(coalesce(option_price, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(option_price, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM naver_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> ''
UNION
SELECT CASE WHEN regexp_replace(coalesce(pay_order_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(pay_order_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM naver_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> ''
UNION
SELECT CASE WHEN regexp_replace(coalesce(sales_link_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(sales_link_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM naver_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> ''
UNION
SELECT CASE WHEN regexp_replace(coalesce(settlement_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(settlement_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM naver_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> ''
UNION
SELECT CASE WHEN regexp_replace(coalesce(quantity, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(quantity, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM coupang_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> ''
UNION
SELECT CASE WHEN regexp_replace(coalesce(shipping_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(shipping_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM coupang_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> ''
UNION
SELECT CASE WHEN regexp_replace(coalesce(paid_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(paid_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM coupang_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> ''
UNION
SELECT CASE WHEN regexp_replace(coalesce(quantity, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(quantity, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM always_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> ''
UNION
SELECT CASE WHEN regexp_replace(coalesce(shipping_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(shipping_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM always_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> ''
UNION
SELECT CASE WHEN regexp_replace(coalesce(product_price, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(product_price, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM always_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> ''
UNION
SELECT CASE WHEN regexp_replace(coalesce(platform_coupon_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(platform_coupon_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM always_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> ''
UNION
SELECT CASE WHEN regexp_replace(coalesce(seller_coupon_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(seller_coupon_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM always_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> ''
UNION
SELECT CASE WHEN regexp_replace(coalesce(settlement_base_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(settlement_base_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM always_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> ''
UNION
SELECT CASE WHEN regexp_replace(coalesce(quantity, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(quantity, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM auction_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> ''
UNION
SELECT CASE WHEN regexp_replace(coalesce(shipping_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(shipping_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM auction_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> ''
UNION
SELECT CASE WHEN regexp_replace(coalesce(sale_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(sale_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM auction_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> ''
UNION
SELECT CASE WHEN regexp_replace(coalesce(seller_coupon_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(seller_coupon_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM auction_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> ''
UNION
SELECT CASE WHEN regexp_replace(coalesce(buyer_coupon_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(buyer_coupon_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM auction_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> ''
UNION
SELECT CASE WHEN regexp_replace(coalesce(member_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(member_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM auction_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> ''
UNION
SELECT CASE WHEN regexp_replace(coalesce(service_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(service_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM auction_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> ''
UNION
SELECT CASE WHEN regexp_replace(coalesce(settlement_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(settlement_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS value FROM auction_export WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> ''
)
SELECT value, (CASE WHEN replace(value, ',', '') = '' THEN CAST(0 AS BIGINT) WHEN regexp_full_match(replace(value, ',', ''), '[+-]?[0-9]+([.]0+)?') THEN TRY_CAST(regexp_extract(replace(value, ',', ''), '^[+-]?[0-9]+') AS BIGINT) END) AS parsed
FROM cells
