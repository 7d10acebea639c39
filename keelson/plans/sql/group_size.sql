-- Rows per travel group, copies counted, groups compared as exact text.
SELECT PassengerId, split_part(PassengerId, '_', 1) AS Group_ID,
       count(*) OVER (PARTITION BY split_part(PassengerId, '_', 1))::BIGINT AS Group_Size
FROM manifest_train
