-- Counts of the cryosleep rule by actual and predicted class, zero cells included.
WITH grid AS (SELECT a AS actual, p AS predicted FROM (VALUES (false), (true)) x(a), (VALUES (false), (true)) y(p)),
obs AS (SELECT Transported AS actual, coalesce(CryoSleep, false) AS predicted, count(*) AS n FROM manifest_train GROUP BY ALL)
SELECT grid.actual, grid.predicted, coalesce(obs.n, 0)::BIGINT AS rows
FROM grid LEFT JOIN obs ON obs.actual = grid.actual AND obs.predicted = grid.predicted
