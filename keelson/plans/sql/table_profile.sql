-- Per column: position, role, rows, nulls and numeric range.
WITH a AS (SELECT count(*) AS rows,
  count_if(PassengerId IS NULL) AS n0,
  count_if(HomePlanet IS NULL) AS n1,
  count_if(CryoSleep IS NULL) AS n2,
  count_if(Cabin IS NULL) AS n3,
  count_if(Destination IS NULL) AS n4,
  count_if(Age IS NULL) AS n5,
  min(Age) AS lo5, max(Age) AS hi5,
  count_if(VIP IS NULL) AS n6,
  count_if(RoomService IS NULL) AS n7,
  min(RoomService) AS lo7, max(RoomService) AS hi7,
  count_if(FoodCourt IS NULL) AS n8,
  min(FoodCourt) AS lo8, max(FoodCourt) AS hi8,
  count_if(ShoppingMall IS NULL) AS n9,
  min(ShoppingMall) AS lo9, max(ShoppingMall) AS hi9,
  count_if(Spa IS NULL) AS n10,
  min(Spa) AS lo10, max(Spa) AS hi10,
  count_if(VRDeck IS NULL) AS n11,
  min(VRDeck) AS lo11, max(VRDeck) AS hi11,
  count_if(Name IS NULL) AS n12,
  count_if(Transported IS NULL) AS n13
  FROM manifest_train)
SELECT 'PassengerId' AS "column", 1::INTEGER AS position, 'text' AS role, rows::BIGINT AS rows, n0::BIGINT AS nulls, NULL::DOUBLE AS "min", NULL::DOUBLE AS "max" FROM a
UNION ALL
SELECT 'HomePlanet' AS "column", 2::INTEGER AS position, 'text' AS role, rows::BIGINT AS rows, n1::BIGINT AS nulls, NULL::DOUBLE AS "min", NULL::DOUBLE AS "max" FROM a
UNION ALL
SELECT 'CryoSleep' AS "column", 3::INTEGER AS position, 'boolean' AS role, rows::BIGINT AS rows, n2::BIGINT AS nulls, NULL::DOUBLE AS "min", NULL::DOUBLE AS "max" FROM a
UNION ALL
SELECT 'Cabin' AS "column", 4::INTEGER AS position, 'text' AS role, rows::BIGINT AS rows, n3::BIGINT AS nulls, NULL::DOUBLE AS "min", NULL::DOUBLE AS "max" FROM a
UNION ALL
SELECT 'Destination' AS "column", 5::INTEGER AS position, 'text' AS role, rows::BIGINT AS rows, n4::BIGINT AS nulls, NULL::DOUBLE AS "min", NULL::DOUBLE AS "max" FROM a
UNION ALL
SELECT 'Age' AS "column", 6::INTEGER AS position, 'numeric' AS role, rows::BIGINT AS rows, n5::BIGINT AS nulls, lo5 AS "min", hi5 AS "max" FROM a
UNION ALL
SELECT 'VIP' AS "column", 7::INTEGER AS position, 'boolean' AS role, rows::BIGINT AS rows, n6::BIGINT AS nulls, NULL::DOUBLE AS "min", NULL::DOUBLE AS "max" FROM a
UNION ALL
SELECT 'RoomService' AS "column", 8::INTEGER AS position, 'numeric' AS role, rows::BIGINT AS rows, n7::BIGINT AS nulls, lo7 AS "min", hi7 AS "max" FROM a
UNION ALL
SELECT 'FoodCourt' AS "column", 9::INTEGER AS position, 'numeric' AS role, rows::BIGINT AS rows, n8::BIGINT AS nulls, lo8 AS "min", hi8 AS "max" FROM a
UNION ALL
SELECT 'ShoppingMall' AS "column", 10::INTEGER AS position, 'numeric' AS role, rows::BIGINT AS rows, n9::BIGINT AS nulls, lo9 AS "min", hi9 AS "max" FROM a
UNION ALL
SELECT 'Spa' AS "column", 11::INTEGER AS position, 'numeric' AS role, rows::BIGINT AS rows, n10::BIGINT AS nulls, lo10 AS "min", hi10 AS "max" FROM a
UNION ALL
SELECT 'VRDeck' AS "column", 12::INTEGER AS position, 'numeric' AS role, rows::BIGINT AS rows, n11::BIGINT AS nulls, lo11 AS "min", hi11 AS "max" FROM a
UNION ALL
SELECT 'Name' AS "column", 13::INTEGER AS position, 'text' AS role, rows::BIGINT AS rows, n12::BIGINT AS nulls, NULL::DOUBLE AS "min", NULL::DOUBLE AS "max" FROM a
UNION ALL
SELECT 'Transported' AS "column", 14::INTEGER AS position, 'boolean' AS role, rows::BIGINT AS rows, n13::BIGINT AS nulls, NULL::DOUBLE AS "min", NULL::DOUBLE AS "max" FROM a
