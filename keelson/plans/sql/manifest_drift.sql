-- Distance between the distributions of each raw feature in the two manifests.
WITH cells AS (
    UNPIVOT (
        SELECT new, CAST(HomePlanet AS varchar) AS HomePlanet, CAST(CryoSleep AS varchar) AS CryoSleep, CAST(Destination AS varchar) AS Destination,
               CAST(VIP AS varchar) AS VIP, CAST(Age AS varchar) AS Age, CAST(RoomService AS varchar) AS RoomService, CAST(FoodCourt AS varchar) AS FoodCourt,
               CAST(ShoppingMall AS varchar) AS ShoppingMall, CAST(Spa AS varchar) AS Spa, CAST(VRDeck AS varchar) AS VRDeck
        FROM (SELECT 0 AS new, * EXCLUDE (Transported) FROM manifest_train UNION ALL BY NAME SELECT 1 AS new, * FROM manifest_test)
    ) ON COLUMNS(* EXCLUDE new) INTO NAME feature VALUE v
), known AS (
    SELECT feature, new, v, feature NOT IN ('HomePlanet', 'CryoSleep', 'Destination', 'VIP') AS numeric,
           CASE WHEN numeric THEN try_cast(v AS double) END AS number
    FROM cells WHERE v != 'nan'
), counts AS (
    SELECT feature, numeric, number, CASE WHEN numeric THEN NULL ELSE v END AS text,
           count(*) FILTER (new = 0) AS a, count(*) FILTER (new = 1) AS b
    FROM known GROUP BY ALL
), summed AS (
    SELECT *, sum(a) OVER everything AS all_a, sum(b) OVER everything AS all_b, sum(a) OVER upto AS upto_a, sum(b) OVER upto AS upto_b,
           min(number) FILTER (a > 0) OVER everything AS lowest, max(number) FILTER (a > 0) OVER everything AS highest
    FROM counts WINDOW everything AS (PARTITION BY feature), upto AS (PARTITION BY feature ORDER BY number, text)
)
SELECT feature, 1 - any_value(all_a) / (SELECT count(*) FROM manifest_train) AS train_nulls,
       1 - any_value(all_b) / (SELECT count(*) FROM manifest_test) AS test_nulls,
       CASE WHEN any_value(numeric) THEN max(abs(upto_a / all_a - upto_b / all_b)) ELSE sum(abs(a / all_a - b / all_b)) / 2 END AS distance,
       CAST(coalesce(sum(b) FILTER (CASE WHEN numeric THEN number < lowest OR number > highest ELSE a = 0 END), 0) AS bigint) AS unseen
FROM summed GROUP BY feature
