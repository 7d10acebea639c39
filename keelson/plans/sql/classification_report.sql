-- Precision, recall, F1 and support of the cryosleep rule; accuracy; macro and weighted means.
WITH t AS (SELECT Transported AS y, coalesce(CryoSleep, false) AS p FROM manifest_train),
k AS (
  SELECT c.name AS label, c.v,
         count_if(t.y = c.v AND t.p = c.v) AS tp, count_if(t.p = c.v) AS pp, count_if(t.y = c.v) AS ap
  FROM (VALUES ('False', false), ('True', true)) c(name, v), t GROUP BY c.name, c.v
), m AS (
  SELECT label,
         CASE WHEN pp > 0 THEN tp / pp ELSE 0 END AS precision,
         CASE WHEN ap > 0 THEN tp / ap ELSE 0 END AS recall, ap AS support FROM k
), f AS (
  SELECT label, precision, recall,
         CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1, support FROM m
), n AS (SELECT count(*) AS n, count_if(y = p) AS hit FROM t)
SELECT label, precision, recall, f1, support::BIGINT AS support FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, hit / n, n::BIGINT FROM n
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), (SELECT n FROM n)::BIGINT FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), (SELECT n FROM n)::BIGINT FROM f
