-- Text after the last slash of the cabin, or 'Unknown' without a cabin.
SELECT PassengerId, coalesce(list_extract(string_split(Cabin, '/'), -1), 'Unknown') AS CabinSide
FROM manifest_train
