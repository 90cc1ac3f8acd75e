-- 올웨이즈 order lines with looked-up keys and the marketplace's money columns.
WITH options AS (
    SELECT option_id, arg_min(option_key, sheet_row) AS option_key, arg_min(option_discount, sheet_row) AS option_discount
    FROM (SELECT sheet_row, CASE WHEN regexp_replace(coalesce(option_code, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(option_code, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS option_id, CASE WHEN regexp_replace(coalesce(option_ref, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(option_ref, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS option_key,
                 CASE WHEN regexp_replace(coalesce(option_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(option_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS option_discount
          FROM product_options)
    GROUP BY option_id
), products AS (
    SELECT product_id, arg_max(option_discount, sheet_row) AS option_discount
    FROM (SELECT sheet_row, CASE WHEN regexp_replace(coalesce(product_code, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(product_code, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS product_id, CASE WHEN regexp_replace(coalesce(option_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(option_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS option_discount
          FROM product_options)
    GROUP BY product_id
), stored AS (
    SELECT platform, mobile, arg_min(cust_key, sheet_row) AS cust_key
    FROM (SELECT sheet_row, CASE WHEN regexp_replace(coalesce(platform_tag, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(platform_tag, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS platform, CASE WHEN regexp_replace(coalesce(cust_mobile, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(cust_mobile, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS mobile, CASE WHEN regexp_replace(coalesce(cust_key, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(cust_key, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS cust_key
          FROM customer_sheet)
    GROUP BY platform, mobile
)
SELECT l.src_file, l.src_row,
       l.order_no || '_올웨이즈' AS order_key,
       coalesce(o.option_key, '') AS option_key,
       coalesce(s.cust_key, l.recipient_mobile || '_올웨이즈') AS customer_key,
       l.order_no AS order_id,
       l.ordered_at AS ordered_at,
       l.ordered_at AS paid_at,
       CAST((CASE WHEN regexp_full_match(replace(l.product_price, ',', ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(replace(l.product_price, ',', '') AS DECIMAL(18, 4)) END) AS DECIMAL(18, 4)) AS sale_amount,
       CAST((CASE WHEN replace(l.platform_coupon_discount, ',', '') = '' THEN CAST(0 AS BIGINT) WHEN regexp_full_match(replace(l.platform_coupon_discount, ',', ''), '[+-]?[0-9]+([.]0+)?') THEN TRY_CAST(regexp_extract(replace(l.platform_coupon_discount, ',', ''), '^[+-]?[0-9]+') AS BIGINT) END) + (CASE WHEN replace(l.seller_coupon_discount, ',', '') = '' THEN CAST(0 AS BIGINT) WHEN regexp_full_match(replace(l.seller_coupon_discount, ',', ''), '[+-]?[0-9]+([.]0+)?') THEN TRY_CAST(regexp_extract(replace(l.seller_coupon_discount, ',', ''), '^[+-]?[0-9]+') AS BIGINT) END) AS DECIMAL(18, 4)) AS discount_amount,
       CAST(0 AS DECIMAL(18, 4)) AS platform_fee,
       CAST((CASE WHEN regexp_full_match(replace(l.settlement_base_amount, ',', ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(replace(l.settlement_base_amount, ',', '') AS DECIMAL(18, 4)) END) AS DECIMAL(18, 4)) AS settlement_amount,
       CAST((CASE WHEN regexp_full_match(replace(l.shipping_fee, ',', ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(replace(l.shipping_fee, ',', '') AS DECIMAL(18, 4)) END) AS DECIMAL(18, 4)) AS shipping_fee,
       (CASE WHEN replace(l.quantity, ',', '') = '' THEN CAST(0 AS BIGINT) WHEN regexp_full_match(replace(l.quantity, ',', ''), '[+-]?[0-9]+([.]0+)?') THEN TRY_CAST(regexp_extract(replace(l.quantity, ',', ''), '^[+-]?[0-9]+') AS BIGINT) END) AS quantity,
       '' AS gift,
       '' AS total_weight,
       '' AS order_status,
       '올웨이즈' AS platform,
       date_trunc('second', l.uploaded_at) AS recorded_at
FROM (
        SELECT src_file, src_row, uploaded_at,
               CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS order_no,
               CASE WHEN regexp_replace(coalesce(product_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(product_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS product_no,
               CASE WHEN regexp_replace(coalesce(option_name, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(option_name, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS option_name,
               CASE WHEN regexp_replace(coalesce(recipient_mobile, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(recipient_mobile, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS recipient_mobile,
               CASE WHEN regexp_replace(coalesce(ordered_at, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(ordered_at, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS ordered_at,
               CASE WHEN regexp_replace(coalesce(quantity, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(quantity, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS quantity,
               CASE WHEN regexp_replace(coalesce(shipping_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(shipping_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS shipping_fee,
               CASE WHEN regexp_replace(coalesce(product_price, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(product_price, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS product_price,
               CASE WHEN regexp_replace(coalesce(platform_coupon_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(platform_coupon_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS platform_coupon_discount,
               CASE WHEN regexp_replace(coalesce(seller_coupon_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(seller_coupon_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS seller_coupon_discount,
               CASE WHEN regexp_replace(coalesce(settlement_base_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(settlement_base_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS settlement_base_amount
        FROM (SELECT DISTINCT ON (src_file, src_row) * FROM always_export)
     ) l
LEFT JOIN options o ON o.option_id = l.product_no || '_' || l.option_name
LEFT JOIN stored s ON s.platform = '올웨이즈' AND s.mobile = l.recipient_mobile
LEFT JOIN products pr ON pr.product_id = l.product_no
WHERE l.order_no <> ''
