-- Customers each export file adds, with files whose lines were all dropped as 0.
WITH new_customers AS (
SELECT customer_key, customer_id, customer_name, customer_mobile, customer_tel, platform, recorded_at, src_file
FROM (
    SELECT mobile || '_11st' AS customer_key, id AS customer_id, name AS customer_name, mobile AS customer_mobile,
           tel AS customer_tel, '11st' AS platform, date_trunc('second', uploaded_at) AS recorded_at, src_file,
           row_number() OVER (PARTITION BY mobile ORDER BY uploaded_at, src_file, src_row) AS rn
    FROM (
        SELECT src_file, src_row, uploaded_at,
               CASE WHEN regexp_replace(coalesce(buyer_mobile, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(buyer_mobile, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS mobile,
               CASE WHEN regexp_replace(coalesce(buyer_id, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(buyer_id, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS id,
               CASE WHEN regexp_replace(coalesce(buyer_name, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(buyer_name, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS name,
               CASE WHEN regexp_replace(coalesce(buyer_tel, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(buyer_tel, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS tel
        FROM (SELECT DISTINCT ON (src_file, src_row) * FROM eleven_export)
        WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> ''
    )
)
WHERE rn = 1
  AND customer_mobile NOT IN (
      SELECT CASE WHEN regexp_replace(coalesce(cust_mobile, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(cust_mobile, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END FROM customer_sheet WHERE CASE WHEN regexp_replace(coalesce(platform_tag, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(platform_tag, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END = '11st')
UNION ALL
SELECT customer_key, customer_id, customer_name, customer_mobile, customer_tel, platform, recorded_at, src_file
FROM (
    SELECT mobile || '_네이버' AS customer_key, id AS customer_id, name AS customer_name, mobile AS customer_mobile,
           tel AS customer_tel, '네이버' AS platform, date_trunc('second', uploaded_at) AS recorded_at, src_file,
           row_number() OVER (PARTITION BY mobile ORDER BY uploaded_at, src_file, src_row) AS rn
    FROM (
        SELECT src_file, src_row, uploaded_at,
               CASE WHEN regexp_replace(coalesce(buyer_mobile, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(buyer_mobile, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS mobile,
               CASE WHEN regexp_replace(coalesce(buyer_id, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(buyer_id, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS id,
               CASE WHEN regexp_replace(coalesce(buyer_name, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(buyer_name, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS name,
               '' AS tel
        FROM (SELECT DISTINCT ON (src_file, src_row) * FROM naver_export)
        WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> ''
    )
)
WHERE rn = 1
  AND customer_mobile NOT IN (
      SELECT CASE WHEN regexp_replace(coalesce(cust_mobile, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(cust_mobile, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END FROM customer_sheet WHERE CASE WHEN regexp_replace(coalesce(platform_tag, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(platform_tag, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END = '네이버')
UNION ALL
SELECT customer_key, customer_id, customer_name, customer_mobile, customer_tel, platform, recorded_at, src_file
FROM (
    SELECT mobile || '_쿠팡' AS customer_key, id AS customer_id, name AS customer_name, mobile AS customer_mobile,
           tel AS customer_tel, '쿠팡' AS platform, date_trunc('second', uploaded_at) AS recorded_at, src_file,
           row_number() OVER (PARTITION BY mobile ORDER BY uploaded_at, src_file, src_row) AS rn
    FROM (
        SELECT src_file, src_row, uploaded_at,
               CASE WHEN regexp_replace(coalesce(buyer_mobile, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(buyer_mobile, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS mobile,
               '' AS id,
               CASE WHEN regexp_replace(coalesce(buyer_name, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(buyer_name, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS name,
               '' AS tel
        FROM (SELECT DISTINCT ON (src_file, src_row) * FROM coupang_export)
        WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> ''
    )
)
WHERE rn = 1
  AND customer_mobile NOT IN (
      SELECT CASE WHEN regexp_replace(coalesce(cust_mobile, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(cust_mobile, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END FROM customer_sheet WHERE CASE WHEN regexp_replace(coalesce(platform_tag, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(platform_tag, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END = '쿠팡')
UNION ALL
SELECT customer_key, customer_id, customer_name, customer_mobile, customer_tel, platform, recorded_at, src_file
FROM (
    SELECT mobile || '_올웨이즈' AS customer_key, id AS customer_id, name AS customer_name, mobile AS customer_mobile,
           tel AS customer_tel, '올웨이즈' AS platform, date_trunc('second', uploaded_at) AS recorded_at, src_file,
           row_number() OVER (PARTITION BY mobile ORDER BY uploaded_at, src_file, src_row) AS rn
    FROM (
        SELECT src_file, src_row, uploaded_at,
               CASE WHEN regexp_replace(coalesce(recipient_mobile, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(recipient_mobile, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS mobile,
               '' AS id,
               CASE WHEN regexp_replace(coalesce(recipient_name, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(recipient_name, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS name,
               '' AS tel
        FROM (SELECT DISTINCT ON (src_file, src_row) * FROM always_export)
        WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> ''
    )
)
WHERE rn = 1
  AND customer_mobile NOT IN (
      SELECT CASE WHEN regexp_replace(coalesce(cust_mobile, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(cust_mobile, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END FROM customer_sheet WHERE CASE WHEN regexp_replace(coalesce(platform_tag, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(platform_tag, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END = '올웨이즈')
UNION ALL
SELECT customer_key, customer_id, customer_name, customer_mobile, customer_tel, platform, recorded_at, src_file
FROM (
    SELECT mobile || '_옥션' AS customer_key, id AS customer_id, name AS customer_name, mobile AS customer_mobile,
           tel AS customer_tel, '옥션' AS platform, date_trunc('second', uploaded_at) AS recorded_at, src_file,
           row_number() OVER (PARTITION BY mobile ORDER BY uploaded_at, src_file, src_row) AS rn
    FROM (
        SELECT src_file, src_row, uploaded_at,
               CASE WHEN regexp_replace(coalesce(buyer_mobile, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(buyer_mobile, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS mobile,
               CASE WHEN regexp_replace(coalesce(buyer_id, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(buyer_id, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS id,
               CASE WHEN regexp_replace(coalesce(buyer_name, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(buyer_name, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS name,
               CASE WHEN regexp_replace(coalesce(buyer_tel, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(buyer_tel, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END AS tel
        FROM (SELECT DISTINCT ON (src_file, src_row) * FROM auction_export)
        WHERE CASE WHEN regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(order_no, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END <> ''
    )
)
WHERE rn = 1
  AND customer_mobile NOT IN (
      SELECT CASE WHEN regexp_replace(coalesce(cust_mobile, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(cust_mobile, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END FROM customer_sheet WHERE CASE WHEN regexp_replace(coalesce(platform_tag, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') = 'nan' THEN '' ELSE regexp_replace(coalesce(platform_tag, ''), '^[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+|[\pZ\x{09}-\x{0d}\x{1c}-\x{1f}\x{85}]+$', '', 'g') END = '옥션')
),
files AS (
    SELECT src_file, '11st' AS platform, min(uploaded_at) AS uploaded_at FROM eleven_export GROUP BY src_file
    UNION ALL SELECT src_file, '네이버', min(uploaded_at) FROM naver_export GROUP BY src_file
    UNION ALL SELECT src_file, '쿠팡', min(uploaded_at) FROM coupang_export GROUP BY src_file
    UNION ALL SELECT src_file, '올웨이즈', min(uploaded_at) FROM always_export GROUP BY src_file
    UNION ALL SELECT src_file, '옥션', min(uploaded_at) FROM auction_export GROUP BY src_file
), added AS (
    SELECT src_file, count(*) AS n FROM new_customers GROUP BY src_file
)
SELECT f.src_file, f.platform, f.uploaded_at, coalesce(a.n, 0) AS new_customers
FROM files f LEFT JOIN added a ON a.src_file = f.src_file
