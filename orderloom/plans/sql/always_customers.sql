-- New 올웨이즈 customers: the first export line per cleaned mobile not stored for 올웨이즈.
SELECT customer_key, customer_id, customer_name, customer_mobile, customer_tel, platform, recorded_at
FROM (
    SELECT mobile || '_올웨이즈' AS customer_key, id AS customer_id, name AS customer_name, mobile AS customer_mobile,
           tel AS customer_tel, '올웨이즈' AS platform, date_trunc('second', uploaded_at) AS recorded_at,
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
