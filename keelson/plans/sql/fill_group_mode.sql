-- Missing planet and destination take the group's most frequent value, ties to the smallest.
WITH t AS (SELECT *, split_part(PassengerId, '_', 1) AS g FROM manifest_train),
hp AS (SELECT g, HomePlanet AS v, row_number() OVER (PARTITION BY g ORDER BY count(*) DESC, HomePlanet) AS rk
       FROM t WHERE HomePlanet IS NOT NULL GROUP BY g, HomePlanet),
de AS (SELECT g, Destination AS v, row_number() OVER (PARTITION BY g ORDER BY count(*) DESC, Destination) AS rk
       FROM t WHERE Destination IS NOT NULL GROUP BY g, Destination)
SELECT t.PassengerId, t.g AS Group_ID, coalesce(t.HomePlanet, hp.v) AS HomePlanet,
       coalesce(t.Destination, de.v) AS Destination
FROM t LEFT JOIN hp ON hp.g = t.g AND hp.rk = 1 LEFT JOIN de ON de.g = t.g AND de.rk = 1
