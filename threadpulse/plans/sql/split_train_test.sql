SELECT c.id,
       CASE WHEN substr(md5('2017:' || c.id), 1, 1) IN ('0', '1', '2', '3', '4', '5', '6', '7')
            THEN 'train' ELSE 'test' END AS half
FROM comment_labels l JOIN comments c ON l.Input_id = c.id
