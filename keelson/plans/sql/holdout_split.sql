-- Distinct ids ranked by the leading 15 hex digits of md5('42:' || id); the first ceil(0.2 d) are held out.
WITH u AS (SELECT DISTINCT PassengerId FROM manifest_train),
h AS (SELECT PassengerId, ('0x' || substr(md5('42:' || PassengerId), 1, 15))::BIGINT AS hv FROM u),
r AS (SELECT PassengerId, row_number() OVER (ORDER BY hv, PassengerId) AS rk, count(*) OVER () AS d FROM h)
SELECT PassengerId, CASE WHEN rk <= ceil(0.2 * d) THEN 'holdout' ELSE 'fit' END AS part FROM r
