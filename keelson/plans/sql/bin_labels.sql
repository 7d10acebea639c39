-- Right-closed age bands with the lowest edge included; outside [0, 120] is NULL.
SELECT PassengerId, Age,
       CASE WHEN Age >= 0 AND Age <= 5 THEN '0-5' WHEN Age > 5 AND Age <= 12 THEN '6-12'
            WHEN Age > 12 AND Age <= 18 THEN '13-18' WHEN Age > 18 AND Age <= 35 THEN '19-35'
            WHEN Age > 35 AND Age <= 55 THEN '36-55' WHEN Age > 55 AND Age <= 120 THEN '55+' END AS Age_Group
FROM manifest_train
