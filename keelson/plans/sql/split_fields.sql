-- Deck, number and side of each cabin string; a missing or unparsable part is NULL.
SELECT PassengerId, Cabin,
       list_extract(string_split(Cabin, '/'), 1) AS Cabin_Deck,
       TRY_CAST(list_extract(string_split(Cabin, '/'), 2) AS DOUBLE) AS Cabin_Num,
       list_extract(string_split(Cabin, '/'), 3) AS Cabin_Side
FROM manifest_train
