-- First five rows in passenger-key order.
SELECT * FROM manifest_train ORDER BY PassengerId LIMIT 5
