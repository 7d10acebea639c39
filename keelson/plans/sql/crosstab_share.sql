-- Share of each label within each cryosleep state.
SELECT CryoSleep, count(*)::BIGINT AS rows,
       count_if(NOT Transported) / count(*) AS share_false, count_if(Transported) / count(*) AS share_true
FROM manifest_train WHERE CryoSleep IS NOT NULL AND Transported IS NOT NULL GROUP BY CryoSleep
