-- md5 bucket split: training when the bucket is below 80.
SELECT enrollee__id, target, CAST(CAST(concat('0x', substr(md5(concat('42', ':', CAST(enrollee__id AS VARCHAR))), 1, 8)) AS BIGINT) % 100 AS INTEGER) AS bucket,
       CAST(CAST(concat('0x', substr(md5(concat('42', ':', CAST(enrollee__id AS VARCHAR))), 1, 8)) AS BIGINT) % 100 AS INTEGER) < 80 AS is_train
FROM aug_train
