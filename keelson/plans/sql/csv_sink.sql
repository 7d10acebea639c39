-- The template as it reads back from a headed CSV answer sheet.
SELECT PassengerId, CASE WHEN Transported THEN 'True' ELSE 'False' END AS Transported FROM submission_template
