-- Sum of the five amounts with missing ones counted as 0.
SELECT PassengerId,
       coalesce(RoomService, 0) + coalesce(FoodCourt, 0) + coalesce(ShoppingMall, 0)
       + coalesce(Spa, 0) + coalesce(VRDeck, 0) AS Total_Spending
FROM manifest_train
