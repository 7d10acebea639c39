-- Gaussian kernel density of age per label on a 200-point grid, jointly normalised.
WITH a AS (SELECT Age AS v, Transported AS cls FROM manifest_train WHERE Age IS NOT NULL AND Transported IS NOT NULL),
tot AS (SELECT count(*) AS n FROM a),
c AS (SELECT cls, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) AS lo, max(v) AS hi
      FROM a GROUP BY cls HAVING count(*) >= 2 AND stddev_samp(v) > 0),
g AS (SELECT cls, h, i AS point, lo - 3 * h + i * (hi - lo + 6 * h) / 199 AS x
      FROM c, range(200) r(i))
SELECT g.cls AS Transported, g.point::INTEGER AS point, g.x AS x,
       sum(exp(-((g.x - a.v) / g.h) * ((g.x - a.v) / g.h) / 2)) / (g.h * sqrt(2 * pi()) * (SELECT n FROM tot)) AS density
FROM g JOIN a ON a.cls = g.cls GROUP BY g.cls, g.point, g.x, g.h
