-- The key, ten raw features and the label.
SELECT PassengerId, HomePlanet, CryoSleep, Destination, Age, VIP, RoomService, FoodCourt,
       ShoppingMall, Spa, VRDeck, Transported
FROM manifest_train
