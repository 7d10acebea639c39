-- Alone in the group, spent anything, aged five or under; never NULL.
SELECT PassengerId,
       count(*) OVER (PARTITION BY split_part(PassengerId, '_', 1)) = 1 AS Is_Alone,
       coalesce(RoomService, 0) + coalesce(FoodCourt, 0) + coalesce(ShoppingMall, 0)
       + coalesce(Spa, 0) + coalesce(VRDeck, 0) > 0 AS Has_Spent,
       coalesce(Age <= 5, false) AS Is_Child
FROM manifest_train
