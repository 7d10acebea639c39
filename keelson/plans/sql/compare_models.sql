-- Accuracy of two rule predictors and their gain over 0.7395.
SELECT 'cryo' AS model, count_if(coalesce(CryoSleep, false) = Transported) / count(*) AS accuracy,
       count_if(coalesce(CryoSleep, false) = Transported) / count(*) - 0.7395 AS gain FROM manifest_train
UNION ALL
SELECT 'cryo_or_toddler', count_if((coalesce(CryoSleep, false) OR coalesce(Age <= 5, false)) = Transported) / count(*),
       count_if((coalesce(CryoSleep, false) OR coalesce(Age <= 5, false)) = Transported) / count(*) - 0.7395 FROM manifest_train
