-- Missing amounts become 0 and missing cryosleep becomes false.
SELECT PassengerId, coalesce(CryoSleep, false) AS CryoSleep,
       coalesce(RoomService, 0) AS RoomService, coalesce(FoodCourt, 0) AS FoodCourt,
       coalesce(ShoppingMall, 0) AS ShoppingMall, coalesce(Spa, 0) AS Spa, coalesce(VRDeck, 0) AS VRDeck
FROM manifest_train
