-- Share transported per age band, missing ages taking the median of the present ones.
WITH med AS (SELECT median(Age) AS m FROM manifest_train),
filled AS (SELECT coalesce(Age, (SELECT m FROM med)) AS a, Transported FROM manifest_train)
SELECT CASE WHEN a >= 0 AND a <= 5 THEN '0-5' WHEN a > 5 AND a <= 12 THEN '6-12'
            WHEN a > 12 AND a <= 18 THEN '13-18' WHEN a > 18 AND a <= 35 THEN '19-35'
            WHEN a > 35 AND a <= 55 THEN '36-55' WHEN a > 55 AND a <= 120 THEN '55+' END AS Age_Group,
       count(*)::BIGINT AS rows, count_if(Transported)::BIGINT AS transported,
       count_if(Transported) / count(*) AS share
FROM filled GROUP BY 1
