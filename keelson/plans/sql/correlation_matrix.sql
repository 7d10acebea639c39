-- Pairwise correlation over rows where both are present, strict lower triangle.
WITH v AS (
  SELECT unnest([
    {'i': 0, 'c': 'Age', 'x': Age}, {'i': 1, 'c': 'RoomService', 'x': RoomService},
    {'i': 2, 'c': 'FoodCourt', 'x': FoodCourt}, {'i': 3, 'c': 'ShoppingMall', 'x': ShoppingMall},
    {'i': 4, 'c': 'Spa', 'x': Spa}, {'i': 5, 'c': 'VRDeck', 'x': VRDeck}]) AS e, rid
  FROM (SELECT *, row_number() OVER () AS rid FROM manifest_train)
), p AS (
  SELECT a.e.c AS row_column, b.e.c AS col_column, a.e.x AS x, b.e.x AS y
  FROM v a JOIN v b ON a.rid = b.rid AND b.e.i < a.e.i
  WHERE a.e.x IS NOT NULL AND b.e.x IS NOT NULL
)
SELECT row_column, col_column,
       CASE WHEN regr_sxx(y, x) * regr_syy(y, x) > 0
            THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS corr
FROM p GROUP BY row_column, col_column
