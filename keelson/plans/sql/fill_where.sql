-- Missing amounts become 0 where the passenger is known to be asleep.
SELECT PassengerId, CryoSleep,
       CASE WHEN CryoSleep AND RoomService IS NULL THEN 0 ELSE RoomService END AS RoomService,
       CASE WHEN CryoSleep AND FoodCourt IS NULL THEN 0 ELSE FoodCourt END AS FoodCourt,
       CASE WHEN CryoSleep AND ShoppingMall IS NULL THEN 0 ELSE ShoppingMall END AS ShoppingMall,
       CASE WHEN CryoSleep AND Spa IS NULL THEN 0 ELSE Spa END AS Spa,
       CASE WHEN CryoSleep AND VRDeck IS NULL THEN 0 ELSE VRDeck END AS VRDeck
FROM manifest_train
