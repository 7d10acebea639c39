-- Six linear features: age filled with the median, cryosleep (missing is false), toddler flag,
-- total spending and the side dummies without the first level (P).
WITH m AS (SELECT median(Age) AS med FROM manifest_train),
t AS (SELECT PassengerId, coalesce(Age, (SELECT med FROM m)) AS a, coalesce(CryoSleep, false) AS cs,
             coalesce(RoomService, 0) + coalesce(FoodCourt, 0) + coalesce(ShoppingMall, 0)
             + coalesce(Spa, 0) + coalesce(VRDeck, 0) AS tot,
             coalesce(list_extract(string_split(Cabin, '/'), -1), 'Unknown') AS side
      FROM manifest_train)
SELECT PassengerId, a AS Age, cs::INTEGER AS CryoSleep, (a <= 5)::INTEGER AS IsToddler, tot AS TotalSpend,
       (side = 'S')::INTEGER AS CabinSide_S, (side = 'Unknown')::INTEGER AS CabinSide_Unknown
FROM t
