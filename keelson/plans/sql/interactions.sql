-- Scaled linear features and every pairwise product.
WITH s AS (
WITH lin AS (
WITH m AS (SELECT median(Age) AS med FROM manifest_train),
t AS (SELECT PassengerId, coalesce(Age, (SELECT med FROM m)) AS a, coalesce(CryoSleep, false) AS cs,
             coalesce(RoomService, 0) + coalesce(FoodCourt, 0) + coalesce(ShoppingMall, 0)
             + coalesce(Spa, 0) + coalesce(VRDeck, 0) AS tot,
             coalesce(list_extract(string_split(Cabin, '/'), -1), 'Unknown') AS side
      FROM manifest_train)
SELECT PassengerId, a AS Age, cs::INTEGER AS CryoSleep, (a <= 5)::INTEGER AS IsToddler, tot AS TotalSpend,
       (side = 'S')::INTEGER AS CabinSide_S, (side = 'Unknown')::INTEGER AS CabinSide_Unknown
FROM t
), st AS (SELECT avg(Age) AS m_Age, CASE WHEN stddev_pop(Age) > 0 THEN stddev_pop(Age) ELSE 1 END AS s_Age, avg(CryoSleep) AS m_CryoSleep, CASE WHEN stddev_pop(CryoSleep) > 0 THEN stddev_pop(CryoSleep) ELSE 1 END AS s_CryoSleep, avg(IsToddler) AS m_IsToddler, CASE WHEN stddev_pop(IsToddler) > 0 THEN stddev_pop(IsToddler) ELSE 1 END AS s_IsToddler, avg(TotalSpend) AS m_TotalSpend, CASE WHEN stddev_pop(TotalSpend) > 0 THEN stddev_pop(TotalSpend) ELSE 1 END AS s_TotalSpend, avg(CabinSide_S) AS m_CabinSide_S, CASE WHEN stddev_pop(CabinSide_S) > 0 THEN stddev_pop(CabinSide_S) ELSE 1 END AS s_CabinSide_S, avg(CabinSide_Unknown) AS m_CabinSide_Unknown, CASE WHEN stddev_pop(CabinSide_Unknown) > 0 THEN stddev_pop(CabinSide_Unknown) ELSE 1 END AS s_CabinSide_Unknown FROM lin)
SELECT PassengerId, (Age - m_Age) / s_Age AS Age, (CryoSleep - m_CryoSleep) / s_CryoSleep AS CryoSleep, (IsToddler - m_IsToddler) / s_IsToddler AS IsToddler, (TotalSpend - m_TotalSpend) / s_TotalSpend AS TotalSpend, (CabinSide_S - m_CabinSide_S) / s_CabinSide_S AS CabinSide_S, (CabinSide_Unknown - m_CabinSide_Unknown) / s_CabinSide_Unknown AS CabinSide_Unknown FROM lin, st
)
SELECT PassengerId, Age, CryoSleep, IsToddler, TotalSpend, CabinSide_S, CabinSide_Unknown, Age * CryoSleep AS Age_x_CryoSleep, Age * IsToddler AS Age_x_IsToddler, Age * TotalSpend AS Age_x_TotalSpend, Age * CabinSide_S AS Age_x_CabinSide_S, Age * CabinSide_Unknown AS Age_x_CabinSide_Unknown, CryoSleep * IsToddler AS CryoSleep_x_IsToddler, CryoSleep * TotalSpend AS CryoSleep_x_TotalSpend, CryoSleep * CabinSide_S AS CryoSleep_x_CabinSide_S, CryoSleep * CabinSide_Unknown AS CryoSleep_x_CabinSide_Unknown, IsToddler * TotalSpend AS IsToddler_x_TotalSpend, IsToddler * CabinSide_S AS IsToddler_x_CabinSide_S, IsToddler * CabinSide_Unknown AS IsToddler_x_CabinSide_Unknown, TotalSpend * CabinSide_S AS TotalSpend_x_CabinSide_S, TotalSpend * CabinSide_Unknown AS TotalSpend_x_CabinSide_Unknown, CabinSide_S * CabinSide_Unknown AS CabinSide_S_x_CabinSide_Unknown FROM s
