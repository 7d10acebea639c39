-- Medians (exact, middle two averaged) and modes (ties to the smallest text) of the labelled
-- rows after parsing, group size, the sleeper rule fill and the group-mode fill.
WITH t AS (
  SELECT PassengerId, HomePlanet, CryoSleep, Destination, Age, VIP, Transported,
         split_part(PassengerId, '_', 1) AS g,
         list_extract(string_split(Cabin, '/'), 1) AS Cabin_Deck,
         TRY_CAST(list_extract(string_split(Cabin, '/'), 2) AS DOUBLE) AS Cabin_Num,
         list_extract(string_split(Cabin, '/'), 3) AS Cabin_Side,
         count(*) OVER (PARTITION BY split_part(PassengerId, '_', 1)) AS Group_Size,
         CASE WHEN CryoSleep AND RoomService IS NULL THEN 0 ELSE RoomService END AS RoomService,
         CASE WHEN CryoSleep AND FoodCourt IS NULL THEN 0 ELSE FoodCourt END AS FoodCourt,
         CASE WHEN CryoSleep AND ShoppingMall IS NULL THEN 0 ELSE ShoppingMall END AS ShoppingMall,
         CASE WHEN CryoSleep AND Spa IS NULL THEN 0 ELSE Spa END AS Spa,
         CASE WHEN CryoSleep AND VRDeck IS NULL THEN 0 ELSE VRDeck END AS VRDeck
  FROM manifest_train),
hp AS (SELECT g, HomePlanet AS v, row_number() OVER (PARTITION BY g ORDER BY count(*) DESC, HomePlanet) AS rk
       FROM t WHERE HomePlanet IS NOT NULL GROUP BY g, HomePlanet),
de AS (SELECT g, Destination AS v, row_number() OVER (PARTITION BY g ORDER BY count(*) DESC, Destination) AS rk
       FROM t WHERE Destination IS NOT NULL GROUP BY g, Destination),
f AS (SELECT t.* REPLACE (coalesce(t.HomePlanet, hp.v) AS HomePlanet, coalesce(t.Destination, de.v) AS Destination)
      FROM t LEFT JOIN hp ON hp.g = t.g AND hp.rk = 1 LEFT JOIN de ON de.g = t.g AND de.rk = 1)
SELECT 'Age' AS "column", 'median' AS kind, median(Age::DOUBLE) AS number, NULL::VARCHAR AS level FROM f HAVING count(Age) > 0
UNION ALL
SELECT 'RoomService' AS "column", 'median' AS kind, median(RoomService::DOUBLE) AS number, NULL::VARCHAR AS level FROM f HAVING count(RoomService) > 0
UNION ALL
SELECT 'FoodCourt' AS "column", 'median' AS kind, median(FoodCourt::DOUBLE) AS number, NULL::VARCHAR AS level FROM f HAVING count(FoodCourt) > 0
UNION ALL
SELECT 'ShoppingMall' AS "column", 'median' AS kind, median(ShoppingMall::DOUBLE) AS number, NULL::VARCHAR AS level FROM f HAVING count(ShoppingMall) > 0
UNION ALL
SELECT 'Spa' AS "column", 'median' AS kind, median(Spa::DOUBLE) AS number, NULL::VARCHAR AS level FROM f HAVING count(Spa) > 0
UNION ALL
SELECT 'VRDeck' AS "column", 'median' AS kind, median(VRDeck::DOUBLE) AS number, NULL::VARCHAR AS level FROM f HAVING count(VRDeck) > 0
UNION ALL
SELECT 'Cabin_Num' AS "column", 'median' AS kind, median(Cabin_Num::DOUBLE) AS number, NULL::VARCHAR AS level FROM f HAVING count(Cabin_Num) > 0
UNION ALL
SELECT 'Group_Size' AS "column", 'median' AS kind, median(Group_Size::DOUBLE) AS number, NULL::VARCHAR AS level FROM f HAVING count(Group_Size) > 0
UNION ALL
SELECT * FROM (SELECT 'HomePlanet' AS "column", 'mode' AS kind, NULL::DOUBLE AS number, CAST(HomePlanet AS VARCHAR) AS level FROM f WHERE HomePlanet IS NOT NULL GROUP BY HomePlanet ORDER BY count(*) DESC, CAST(HomePlanet AS VARCHAR) LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'Destination' AS "column", 'mode' AS kind, NULL::DOUBLE AS number, CAST(Destination AS VARCHAR) AS level FROM f WHERE Destination IS NOT NULL GROUP BY Destination ORDER BY count(*) DESC, CAST(Destination AS VARCHAR) LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'Cabin_Deck' AS "column", 'mode' AS kind, NULL::DOUBLE AS number, CAST(Cabin_Deck AS VARCHAR) AS level FROM f WHERE Cabin_Deck IS NOT NULL GROUP BY Cabin_Deck ORDER BY count(*) DESC, CAST(Cabin_Deck AS VARCHAR) LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'Cabin_Side' AS "column", 'mode' AS kind, NULL::DOUBLE AS number, CAST(Cabin_Side AS VARCHAR) AS level FROM f WHERE Cabin_Side IS NOT NULL GROUP BY Cabin_Side ORDER BY count(*) DESC, CAST(Cabin_Side AS VARCHAR) LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'CryoSleep' AS "column", 'mode' AS kind, NULL::DOUBLE AS number, CAST(CryoSleep AS VARCHAR) AS level FROM f WHERE CryoSleep IS NOT NULL GROUP BY CryoSleep ORDER BY count(*) DESC, CAST(CryoSleep AS VARCHAR) LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'VIP' AS "column", 'mode' AS kind, NULL::DOUBLE AS number, CAST(VIP AS VARCHAR) AS level FROM f WHERE VIP IS NOT NULL GROUP BY VIP ORDER BY count(*) DESC, CAST(VIP AS VARCHAR) LIMIT 1)
