-- Dispatch date per export file: the upload day, or the next day from 18:00 on.
WITH f AS (
    SELECT src_file, uploaded_at FROM eleven_export
    UNION ALL SELECT src_file, uploaded_at FROM naver_export
    UNION ALL SELECT src_file, uploaded_at FROM coupang_export
    UNION ALL SELECT src_file, uploaded_at FROM always_export
    UNION ALL SELECT src_file, uploaded_at FROM auction_export
), a AS (
    SELECT src_file, date_trunc('second', min(uploaded_at)) AS as_of FROM f GROUP BY src_file
)
SELECT src_file, as_of,
       CAST(CASE WHEN hour(as_of) >= 18 THEN as_of + INTERVAL 1 DAY ELSE as_of END AS DATE) AS dispatch_date
FROM a
