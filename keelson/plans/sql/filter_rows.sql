-- Sleepers with a cabin, an age in [0, 120] and one of two destinations.
SELECT * FROM manifest_train
WHERE CryoSleep AND Cabin IS NOT NULL AND Age BETWEEN 0 AND 120
  AND Destination IN ('TRAPPIST-1e', '55 Cancri e')
