-- Rows and share of each target value.
SELECT target, count(*) AS rows, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM aug_train
GROUP BY target
