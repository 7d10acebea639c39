-- Count and percentage per label.
SELECT Transported, count(*)::BIGINT AS rows, 100.0 * count(*) / sum(count(*)) OVER () AS percent
FROM manifest_train GROUP BY Transported
