-- Rows per observed cabin side and label.
WITH s AS (SELECT list_extract(string_split(Cabin, '/'), 3) AS Cabin_Side, Transported FROM manifest_train)
SELECT Cabin_Side, Transported, count(*)::BIGINT AS rows FROM s
WHERE Cabin_Side IS NOT NULL AND Transported IS NOT NULL GROUP BY ALL
