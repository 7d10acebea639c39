-- Cabin side token as dummies without the first sorted level.
WITH t AS (SELECT PassengerId, coalesce(list_extract(string_split(Cabin, '/'), -1), 'Unknown') AS side FROM manifest_train)
SELECT PassengerId, (side = 'S')::INTEGER AS CabinSide_S, (side = 'Unknown')::INTEGER AS CabinSide_Unknown FROM t
