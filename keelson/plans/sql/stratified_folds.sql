-- Within each label, distinct ids in md5('42:' || id) order dealt into folds 0 to 4.
WITH u AS (SELECT DISTINCT PassengerId, Transported FROM manifest_train),
h AS (SELECT *, ('0x' || substr(md5('42:' || PassengerId), 1, 15))::BIGINT AS hv FROM u)
SELECT PassengerId, Transported,
       ((row_number() OVER (PARTITION BY Transported ORDER BY hv, PassengerId) - 1) % 5)::INTEGER AS fold
FROM h
