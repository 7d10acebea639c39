-- Ids of the unlabelled manifest missing from the template, and template ids not in it.
SELECT 'missing' AS side, PassengerId FROM (SELECT DISTINCT PassengerId FROM manifest_test
  EXCEPT SELECT DISTINCT PassengerId FROM submission_template)
UNION ALL
SELECT 'extra' AS side, PassengerId FROM (SELECT DISTINCT PassengerId FROM submission_template
  EXCEPT SELECT DISTINCT PassengerId FROM manifest_test)
