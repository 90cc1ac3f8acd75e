-- Export files whose distinct rows (without file name and upload time) equal an earlier file's.
WITH r AS (
    SELECT '11st' AS platform, t.src_file, t.uploaded_at,
           json_merge_patch(to_json(t), '{"src_file":null,"uploaded_at":null}') AS j
    FROM eleven_export t
    UNION ALL
    SELECT '네이버', t.src_file, t.uploaded_at, json_merge_patch(to_json(t), '{"src_file":null,"uploaded_at":null}')
    FROM naver_export t
    UNION ALL
    SELECT '쿠팡', t.src_file, t.uploaded_at, json_merge_patch(to_json(t), '{"src_file":null,"uploaded_at":null}')
    FROM coupang_export t
    UNION ALL
    SELECT '올웨이즈', t.src_file, t.uploaded_at, json_merge_patch(to_json(t), '{"src_file":null,"uploaded_at":null}')
    FROM always_export t
    UNION ALL
    SELECT '옥션', t.src_file, t.uploaded_at, json_merge_patch(to_json(t), '{"src_file":null,"uploaded_at":null}')
    FROM auction_export t
), files AS (
    SELECT platform, src_file, min(uploaded_at) AS uploaded_at, list_sort(list(DISTINCT CAST(j AS VARCHAR))) AS content
    FROM r
    GROUP BY platform, src_file
), ranked AS (
    SELECT *,
           first_value(src_file) OVER w AS original,
           first_value(uploaded_at) OVER w AS original_uploaded_at,
           row_number() OVER w AS rn
    FROM files
    WINDOW w AS (PARTITION BY platform, content ORDER BY uploaded_at, src_file)
)
SELECT src_file, platform, original, uploaded_at, original_uploaded_at
FROM ranked
WHERE rn > 1
