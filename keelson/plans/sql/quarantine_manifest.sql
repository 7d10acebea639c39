-- One row per passenger of either manifest with the validity rules that the raw record breaks.
WITH manifest AS (
    SELECT 'train' AS split, * EXCLUDE (Transported) FROM manifest_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM manifest_test
), parsed AS (
    SELECT DISTINCT split, PassengerId, Cabin, Age, CryoSleep,
           string_split(Cabin, '/') AS part,
           [nullif(x, 'nan'::double) FOR x IN [RoomService, FoodCourt, ShoppingMall, Spa, VRDeck] IF x IS NOT NULL AND NOT isnan(x)] AS amounts
    FROM manifest
), judged AS (
    SELECT split, PassengerId, concat_ws(',',
        CASE WHEN NOT regexp_full_match(split_part(PassengerId, '_', 1), '[0-9]+') THEN 'group' END,
        CASE WHEN Cabin IS NOT NULL AND (coalesce(part[1], '') = '' OR coalesce(part[3], '') = ''
             OR NOT coalesce(regexp_full_match(part[2], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
             OR try_cast(part[2] AS double) < 0) THEN 'cabin' END,
        CASE WHEN NOT isnan(Age) AND (Age < 0 OR Age > 120) THEN 'age' END,
        CASE WHEN list_min(amounts) < 0 THEN 'amount' END,
        CASE WHEN CryoSleep AND len(list_filter(amounts, lambda x: x != 0)) > 0 THEN 'cryosleep' END) AS reasons
    FROM parsed
)
SELECT split, PassengerId, reasons = '' AS accepted, reasons FROM judged
