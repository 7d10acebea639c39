-- Booleans as 0/1, the label as an integer and as text.
SELECT PassengerId, CryoSleep::INTEGER AS CryoSleep, VIP::INTEGER AS VIP,
       Transported::INTEGER AS Transported_int,
       CASE WHEN Transported THEN 'True' WHEN NOT Transported THEN 'False' END AS Transported_text
FROM manifest_train
