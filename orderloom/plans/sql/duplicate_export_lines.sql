-- Export rows that occur more than once, equal in every column (NULL equal to NULL).
SELECT '11st' AS platform, e.src_file, e.src_row, count(*) AS copies
FROM eleven_export e GROUP BY e, e.src_file, e.src_row HAVING count(*) > 1
UNION ALL
SELECT '네이버', e.src_file, e.src_row, count(*) FROM naver_export e GROUP BY e, e.src_file, e.src_row HAVING count(*) > 1
UNION ALL
SELECT '쿠팡', e.src_file, e.src_row, count(*) FROM coupang_export e GROUP BY e, e.src_file, e.src_row HAVING count(*) > 1
UNION ALL
SELECT '올웨이즈', e.src_file, e.src_row, count(*) FROM always_export e GROUP BY e, e.src_file, e.src_row HAVING count(*) > 1
UNION ALL
SELECT '옥션', e.src_file, e.src_row, count(*) FROM auction_export e GROUP BY e, e.src_file, e.src_row HAVING count(*) > 1
