-- Distinct buyers and orders per marketplace and month.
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
),
orders AS (
SELECT l.src_file, l.src_row,
       l.order_no || '_11st' AS order_key,
       coalesce(o.option_key, '') AS option_key,
       coalesce(s.cust_key, l.buyer_mobile || '_11st') AS customer_key,
       l.order_no AS order_id,
       l.ordered_at AS ordered_at,
       l.paid_at AS paid_at,
       CAST((CASE WHEN regexp_full_match(replace(l.order_amount, ',', ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(replace(l.order_amount, ',', '') AS DECIMAL(18, 4)) END) AS DECIMAL(18, 4)) AS sale_amount,
       CAST((CASE WHEN replace(l.seller_base_discount, ',', '') = '' THEN CAST(0 AS BIGINT) WHEN regexp_full_match(replace(l.seller_base_discount, ',', ''), '[+-]?[0-9]+([.]0+)?') THEN TRY_CAST(regexp_extract(replace(l.seller_base_discount, ',', ''), '^[+-]?[0-9]+') AS BIGINT) END) + (CASE WHEN replace(l.seller_extra_discount, ',', '') = '' THEN CAST(0 AS BIGINT) WHEN regexp_full_match(replace(l.seller_extra_discount, ',', ''), '[+-]?[0-9]+([.]0+)?') THEN TRY_CAST(regexp_extract(replace(l.seller_extra_discount, ',', ''), '^[+-]?[0-9]+') AS BIGINT) END) AS DECIMAL(18, 4)) AS discount_amount,
       CAST((CASE WHEN regexp_full_match(replace(l.service_fee, ',', ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(replace(l.service_fee, ',', '') AS DECIMAL(18, 4)) END) AS DECIMAL(18, 4)) AS platform_fee,
       CAST((CASE WHEN regexp_full_match(replace(l.settlement_amount, ',', ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(replace(l.settlement_amount, ',', '') AS DECIMAL(18, 4)) END) AS DECIMAL(18, 4)) AS settlement_amount,
       CAST((CASE WHEN regexp_full_match(replace(l.shipping_fee, ',', ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(replace(l.shipping_fee, ',', '') AS DECIMAL(18, 4)) END) AS DECIMAL(18, 4)) AS shipping_fee,
       (CASE WHEN replace(l.quantity, ',', '') = '' THEN CAST(0 AS BIGINT) WHEN regexp_full_match(replace(l.quantity, ',', ''), '[+-]?[0-9]+([.]0+)?') THEN TRY_CAST(regexp_extract(replace(l.quantity, ',', ''), '^[+-]?[0-9]+') AS BIGINT) END) AS quantity,
       '' AS gift,
       '' AS total_weight,
       '' AS order_status,
       '11st' AS platform,
       date_trunc('second', l.uploaded_at) AS recorded_at
FROM (
        SELECT src_file, src_row, uploaded_at,
               CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS order_no,
               CASE WHEN regexp_replace(coalesce(product_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(product_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS product_no,
               CASE WHEN regexp_replace(coalesce(option_name, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(option_name, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS option_name,
               CASE WHEN regexp_replace(coalesce(buyer_mobile, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(buyer_mobile, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS buyer_mobile,
               CASE WHEN regexp_replace(coalesce(ordered_at, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(ordered_at, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS ordered_at,
               CASE WHEN regexp_replace(coalesce(paid_at, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(paid_at, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS paid_at,
               CASE WHEN regexp_replace(coalesce(quantity, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(quantity, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS quantity,
               CASE WHEN regexp_replace(coalesce(shipping_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(shipping_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS shipping_fee,
               CASE WHEN regexp_replace(coalesce(order_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS order_amount,
               CASE WHEN regexp_replace(coalesce(seller_base_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(seller_base_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS seller_base_discount,
               CASE WHEN regexp_replace(coalesce(seller_extra_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(seller_extra_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS seller_extra_discount,
               CASE WHEN regexp_replace(coalesce(service_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(service_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS service_fee,
               CASE WHEN regexp_replace(coalesce(settlement_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(settlement_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS settlement_amount
        FROM (SELECT DISTINCT ON (src_file, src_row) * FROM eleven_export)
     ) l
LEFT JOIN options o ON o.option_id = l.product_no || '_' || l.option_name
LEFT JOIN stored s ON s.platform = '11st' AND s.mobile = l.buyer_mobile
LEFT JOIN products pr ON pr.product_id = l.product_no
WHERE l.order_no <> ''
UNION ALL
SELECT l.src_file, l.src_row,
       l.order_no || '_네이버' AS order_key,
       coalesce(o.option_key, '') AS option_key,
       coalesce(s.cust_key, l.buyer_mobile || '_네이버') AS customer_key,
       l.order_no AS order_id,
       l.ordered_at AS ordered_at,
       l.paid_at AS paid_at,
       CAST((CASE WHEN replace(l.product_price, ',', '') = '' THEN CAST(0 AS BIGINT) WHEN regexp_full_match(replace(l.product_price, ',', ''), '[+-]?[0-9]+([.]0+)?') THEN TRY_CAST(regexp_extract(replace(l.product_price, ',', ''), '^[+-]?[0-9]+') AS BIGINT) END) + (CASE WHEN replace(l.option_price, ',', '') = '' THEN CAST(0 AS BIGINT) WHEN regexp_full_match(replace(l.option_price, ',', ''), '[+-]?[0-9]+([.]0+)?') THEN TRY_CAST(regexp_extract(replace(l.option_price, ',', ''), '^[+-]?[0-9]+') AS BIGINT) END) * (CASE WHEN replace(l.quantity, ',', '') = '' THEN CAST(0 AS BIGINT) WHEN regexp_full_match(replace(l.quantity, ',', ''), '[+-]?[0-9]+([.]0+)?') THEN TRY_CAST(regexp_extract(replace(l.quantity, ',', ''), '^[+-]?[0-9]+') AS BIGINT) END) AS DECIMAL(18, 4)) AS sale_amount,
       CAST(CASE WHEN coalesce(o.option_key, '') = '' THEN CAST(0 AS BIGINT) ELSE (CASE WHEN replace(o.option_discount, ',', '') = '' THEN CAST(0 AS BIGINT) WHEN regexp_full_match(replace(o.option_discount, ',', ''), '[+-]?[0-9]+([.]0+)?') THEN TRY_CAST(regexp_extract(replace(o.option_discount, ',', ''), '^[+-]?[0-9]+') AS BIGINT) END) END AS DECIMAL(18, 4)) AS discount_amount,
       CAST((CASE WHEN replace(l.pay_order_fee, ',', '') = '' THEN CAST(0 AS BIGINT) WHEN regexp_full_match(replace(l.pay_order_fee, ',', ''), '[+-]?[0-9]+([.]0+)?') THEN TRY_CAST(regexp_extract(replace(l.pay_order_fee, ',', ''), '^[+-]?[0-9]+') AS BIGINT) END) + (CASE WHEN replace(l.sales_link_fee, ',', '') = '' THEN CAST(0 AS BIGINT) WHEN regexp_full_match(replace(l.sales_link_fee, ',', ''), '[+-]?[0-9]+([.]0+)?') THEN TRY_CAST(regexp_extract(replace(l.sales_link_fee, ',', ''), '^[+-]?[0-9]+') AS BIGINT) END) AS DECIMAL(18, 4)) AS platform_fee,
       CAST((CASE WHEN regexp_full_match(replace(l.settlement_amount, ',', ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(replace(l.settlement_amount, ',', '') AS DECIMAL(18, 4)) END) AS DECIMAL(18, 4)) AS settlement_amount,
       CAST((CASE WHEN regexp_full_match(replace(l.shipping_fee, ',', ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(replace(l.shipping_fee, ',', '') AS DECIMAL(18, 4)) END) AS DECIMAL(18, 4)) AS shipping_fee,
       (CASE WHEN replace(l.quantity, ',', '') = '' THEN CAST(0 AS BIGINT) WHEN regexp_full_match(replace(l.quantity, ',', ''), '[+-]?[0-9]+([.]0+)?') THEN TRY_CAST(regexp_extract(replace(l.quantity, ',', ''), '^[+-]?[0-9]+') AS BIGINT) END) AS quantity,
       l.gift AS gift,
       '' AS total_weight,
       l.order_status AS order_status,
       '네이버' AS platform,
       date_trunc('second', l.uploaded_at) AS recorded_at
FROM (
        SELECT src_file, src_row, uploaded_at,
               CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS order_no,
               CASE WHEN regexp_replace(coalesce(product_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(product_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS product_no,
               CASE WHEN regexp_replace(coalesce(option_name, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(option_name, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS option_name,
               CASE WHEN regexp_replace(coalesce(buyer_mobile, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(buyer_mobile, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS buyer_mobile,
               CASE WHEN regexp_replace(coalesce(ordered_at, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(ordered_at, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS ordered_at,
               CASE WHEN regexp_replace(coalesce(paid_at, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(paid_at, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS paid_at,
               CASE WHEN regexp_replace(coalesce(quantity, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(quantity, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS quantity,
               CASE WHEN regexp_replace(coalesce(shipping_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(shipping_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS shipping_fee,
               CASE WHEN regexp_replace(coalesce(product_price, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(product_price, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS product_price,
               CASE WHEN regexp_replace(coalesce(option_price, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(option_price, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS option_price,
               CASE WHEN regexp_replace(coalesce(pay_order_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(pay_order_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS pay_order_fee,
               CASE WHEN regexp_replace(coalesce(sales_link_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(sales_link_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS sales_link_fee,
               CASE WHEN regexp_replace(coalesce(settlement_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(settlement_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS settlement_amount,
               CASE WHEN regexp_replace(coalesce(gift, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(gift, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS gift,
               CASE WHEN regexp_replace(coalesce(order_status, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_status, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS order_status
        FROM (SELECT DISTINCT ON (src_file, src_row) * FROM naver_export)
     ) l
LEFT JOIN options o ON o.option_id = l.product_no || '_' || l.option_name
LEFT JOIN stored s ON s.platform = '네이버' AND s.mobile = l.buyer_mobile
LEFT JOIN products pr ON pr.product_id = l.product_no
WHERE l.order_no <> ''
UNION ALL
SELECT l.src_file, l.src_row,
       l.order_no || '_쿠팡' AS order_key,
       coalesce(o.option_key, '') AS option_key,
       coalesce(s.cust_key, l.buyer_mobile || '_쿠팡') AS customer_key,
       l.order_no AS order_id,
       l.order_date AS ordered_at,
       l.order_date AS paid_at,
       CAST((CASE WHEN regexp_full_match(replace(l.paid_amount, ',', ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(replace(l.paid_amount, ',', '') AS DECIMAL(18, 4)) END) AS DECIMAL(18, 4)) AS sale_amount,
       CAST(CASE WHEN coalesce(o.option_key, '') = '' THEN CAST(0 AS BIGINT) ELSE (CASE WHEN replace(o.option_discount, ',', '') = '' THEN CAST(0 AS BIGINT) WHEN regexp_full_match(replace(o.option_discount, ',', ''), '[+-]?[0-9]+([.]0+)?') THEN TRY_CAST(regexp_extract(replace(o.option_discount, ',', ''), '^[+-]?[0-9]+') AS BIGINT) END) END AS DECIMAL(18, 4)) AS discount_amount,
       CAST((CASE WHEN replace(l.paid_amount, ',', '') = '' THEN CAST(0 AS BIGINT) WHEN regexp_full_match(replace(l.paid_amount, ',', ''), '[+-]?[0-9]+([.]0+)?') THEN TRY_CAST(regexp_extract(replace(l.paid_amount, ',', ''), '^[+-]?[0-9]+') AS BIGINT) END) * 0.1166 AS DECIMAL(18, 4)) AS platform_fee,
       CAST((CASE WHEN replace(l.paid_amount, ',', '') = '' THEN CAST(0 AS BIGINT) WHEN regexp_full_match(replace(l.paid_amount, ',', ''), '[+-]?[0-9]+([.]0+)?') THEN TRY_CAST(regexp_extract(replace(l.paid_amount, ',', ''), '^[+-]?[0-9]+') AS BIGINT) END) - (CASE WHEN pr.product_id IS NULL THEN CAST(0 AS BIGINT) ELSE (CASE WHEN replace(pr.option_discount, ',', '') = '' THEN CAST(0 AS BIGINT) WHEN regexp_full_match(replace(pr.option_discount, ',', ''), '[+-]?[0-9]+([.]0+)?') THEN TRY_CAST(regexp_extract(replace(pr.option_discount, ',', ''), '^[+-]?[0-9]+') AS BIGINT) END) END) - (CASE WHEN replace(l.paid_amount, ',', '') = '' THEN CAST(0 AS BIGINT) WHEN regexp_full_match(replace(l.paid_amount, ',', ''), '[+-]?[0-9]+([.]0+)?') THEN TRY_CAST(regexp_extract(replace(l.paid_amount, ',', ''), '^[+-]?[0-9]+') AS BIGINT) END) * 0.1166 AS DECIMAL(18, 4)) AS settlement_amount,
       CAST((CASE WHEN regexp_full_match(replace(l.shipping_fee, ',', ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(replace(l.shipping_fee, ',', '') AS DECIMAL(18, 4)) END) AS DECIMAL(18, 4)) AS shipping_fee,
       (CASE WHEN replace(l.quantity, ',', '') = '' THEN CAST(0 AS BIGINT) WHEN regexp_full_match(replace(l.quantity, ',', ''), '[+-]?[0-9]+([.]0+)?') THEN TRY_CAST(regexp_extract(replace(l.quantity, ',', ''), '^[+-]?[0-9]+') AS BIGINT) END) AS quantity,
       '' AS gift,
       '' AS total_weight,
       '' AS order_status,
       '쿠팡' AS platform,
       date_trunc('second', l.uploaded_at) AS recorded_at
FROM (
        SELECT src_file, src_row, uploaded_at,
               CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS order_no,
               CASE WHEN regexp_replace(coalesce(option_id, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(option_id, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS option_id,
               CASE WHEN regexp_replace(coalesce(listed_option_name, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(listed_option_name, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS listed_option_name,
               CASE WHEN regexp_replace(coalesce(buyer_mobile, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(buyer_mobile, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS buyer_mobile,
               CASE WHEN regexp_replace(coalesce(order_date, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_date, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS order_date,
               CASE WHEN regexp_replace(coalesce(quantity, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(quantity, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS quantity,
               CASE WHEN regexp_replace(coalesce(shipping_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(shipping_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS shipping_fee,
               CASE WHEN regexp_replace(coalesce(paid_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(paid_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS paid_amount
        FROM (SELECT DISTINCT ON (src_file, src_row) * FROM coupang_export)
     ) l
LEFT JOIN options o ON o.option_id = l.option_id || '_' || l.listed_option_name
LEFT JOIN stored s ON s.platform = '쿠팡' AND s.mobile = l.buyer_mobile
LEFT JOIN products pr ON pr.product_id = l.option_id
WHERE l.order_no <> ''
UNION ALL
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
UNION ALL
SELECT l.src_file, l.src_row,
       l.order_no || '_옥션' AS order_key,
       coalesce(o.option_key, '') AS option_key,
       coalesce(s.cust_key, l.buyer_mobile || '_옥션') AS customer_key,
       l.order_no AS order_id,
       l.ordered_at AS ordered_at,
       l.paid_at AS paid_at,
       CAST((CASE WHEN regexp_full_match(replace(l.sale_amount, ',', ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(replace(l.sale_amount, ',', '') AS DECIMAL(18, 4)) END) AS DECIMAL(18, 4)) AS sale_amount,
       CAST((CASE WHEN replace(l.seller_coupon_discount, ',', '') = '' THEN CAST(0 AS BIGINT) WHEN regexp_full_match(replace(l.seller_coupon_discount, ',', ''), '[+-]?[0-9]+([.]0+)?') THEN TRY_CAST(regexp_extract(replace(l.seller_coupon_discount, ',', ''), '^[+-]?[0-9]+') AS BIGINT) END) + (CASE WHEN replace(l.buyer_coupon_amount, ',', '') = '' THEN CAST(0 AS BIGINT) WHEN regexp_full_match(replace(l.buyer_coupon_amount, ',', ''), '[+-]?[0-9]+([.]0+)?') THEN TRY_CAST(regexp_extract(replace(l.buyer_coupon_amount, ',', ''), '^[+-]?[0-9]+') AS BIGINT) END) + (CASE WHEN replace(l.member_discount, ',', '') = '' THEN CAST(0 AS BIGINT) WHEN regexp_full_match(replace(l.member_discount, ',', ''), '[+-]?[0-9]+([.]0+)?') THEN TRY_CAST(regexp_extract(replace(l.member_discount, ',', ''), '^[+-]?[0-9]+') AS BIGINT) END) AS DECIMAL(18, 4)) AS discount_amount,
       CAST((CASE WHEN regexp_full_match(replace(l.service_fee, ',', ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(replace(l.service_fee, ',', '') AS DECIMAL(18, 4)) END) AS DECIMAL(18, 4)) AS platform_fee,
       CAST((CASE WHEN regexp_full_match(replace(l.settlement_amount, ',', ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(replace(l.settlement_amount, ',', '') AS DECIMAL(18, 4)) END) AS DECIMAL(18, 4)) AS settlement_amount,
       CAST((CASE WHEN regexp_full_match(replace(l.shipping_fee, ',', ''), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(replace(l.shipping_fee, ',', '') AS DECIMAL(18, 4)) END) AS DECIMAL(18, 4)) AS shipping_fee,
       (CASE WHEN replace(l.quantity, ',', '') = '' THEN CAST(0 AS BIGINT) WHEN regexp_full_match(replace(l.quantity, ',', ''), '[+-]?[0-9]+([.]0+)?') THEN TRY_CAST(regexp_extract(replace(l.quantity, ',', ''), '^[+-]?[0-9]+') AS BIGINT) END) AS quantity,
       l.gift AS gift,
       '' AS total_weight,
       '' AS order_status,
       '옥션' AS platform,
       date_trunc('second', l.uploaded_at) AS recorded_at
FROM (
        SELECT src_file, src_row, uploaded_at,
               CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS order_no,
               CASE WHEN regexp_replace(coalesce(product_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(product_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS product_no,
               CASE WHEN regexp_replace(coalesce(option_name, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(option_name, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS option_name,
               CASE WHEN regexp_replace(coalesce(buyer_mobile, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(buyer_mobile, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS buyer_mobile,
               CASE WHEN regexp_replace(coalesce(ordered_at, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(ordered_at, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS ordered_at,
               CASE WHEN regexp_replace(coalesce(paid_at, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(paid_at, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS paid_at,
               CASE WHEN regexp_replace(coalesce(quantity, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(quantity, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS quantity,
               CASE WHEN regexp_replace(coalesce(shipping_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(shipping_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS shipping_fee,
               CASE WHEN regexp_replace(coalesce(sale_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(sale_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS sale_amount,
               CASE WHEN regexp_replace(coalesce(seller_coupon_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(seller_coupon_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS seller_coupon_discount,
               CASE WHEN regexp_replace(coalesce(buyer_coupon_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(buyer_coupon_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS buyer_coupon_amount,
               CASE WHEN regexp_replace(coalesce(member_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(member_discount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS member_discount,
               CASE WHEN regexp_replace(coalesce(service_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(service_fee, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS service_fee,
               CASE WHEN regexp_replace(coalesce(settlement_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(settlement_amount, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS settlement_amount,
               CASE WHEN regexp_replace(coalesce(gift, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(gift, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS gift
        FROM (SELECT DISTINCT ON (src_file, src_row) * FROM auction_export)
     ) l
LEFT JOIN options o ON o.option_id = l.product_no || '_' || l.option_name
LEFT JOIN stored s ON s.platform = '옥션' AND s.mobile = l.buyer_mobile
LEFT JOIN products pr ON pr.product_id = l.product_no
WHERE l.order_no <> ''
)
SELECT platform, CAST(date_trunc('month', recorded_at) AS DATE) AS month,
       count(DISTINCT customer_key) AS buyers,
       count(DISTINCT order_key) AS orders
FROM orders
GROUP BY 1, 2
