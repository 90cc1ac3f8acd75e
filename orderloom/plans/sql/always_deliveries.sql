-- 올웨이즈 delivery rows: one per distinct export line with an order number.
SELECT src_file, src_row,
       '배송_' || CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END || '_올웨이즈' AS delivery_key,
       CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END || '_올웨이즈' AS order_key,
       CASE WHEN regexp_replace(coalesce(address, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(address, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS address,
       CASE WHEN regexp_replace(coalesce(postcode, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(postcode, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS postcode,
       CASE WHEN regexp_replace(coalesce(entrance_code, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(entrance_code, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS message,
       CAST(CASE WHEN hour(date_trunc('second', uploaded_at)) >= 18
                 THEN date_trunc('second', uploaded_at) + INTERVAL 1 DAY
                 ELSE date_trunc('second', uploaded_at) END AS DATE) AS dispatch_date,
       '1' AS delivery_round,
       CASE WHEN regexp_replace(coalesce(receive_method, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(receive_method, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS pickup_method,
       '' AS pickup_date,
       CASE WHEN regexp_replace(coalesce(recipient_mobile, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(recipient_mobile, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS recipient_mobile,
       '' AS recipient_tel,
       CASE WHEN regexp_replace(coalesce(recipient_name, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(recipient_name, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS recipient_name,
       '' AS freight_terms,
       '' AS freight_amount,
       date_trunc('second', uploaded_at) AS recorded_at
FROM (SELECT DISTINCT ON (src_file, src_row) * FROM always_export)
WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> ''
