-- The 15 distinct passengers with the largest total spending.
WITH t AS (SELECT DISTINCT PassengerId,
             coalesce(RoomService, 0) + coalesce(FoodCourt, 0) + coalesce(ShoppingMall, 0)
             + coalesce(Spa, 0) + coalesce(VRDeck, 0) AS Total_Spending FROM manifest_train)
SELECT (row_number() OVER (ORDER BY Total_Spending DESC, PassengerId))::INTEGER AS rank, PassengerId, Total_Spending
FROM t ORDER BY rank LIMIT 15
