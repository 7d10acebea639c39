-- Planet and destination dummies of the unlabelled manifest with training levels only.
SELECT PassengerId,
       coalesce(HomePlanet = 'Earth', false)::INTEGER AS HomePlanet_Earth,
       coalesce(HomePlanet = 'Europa', false)::INTEGER AS HomePlanet_Europa,
       coalesce(HomePlanet = 'Mars', false)::INTEGER AS HomePlanet_Mars,
       coalesce(Destination = '55 Cancri e', false)::INTEGER AS Destination_55_Cancri_e,
       coalesce(Destination = 'PSO J318.5-22', false)::INTEGER AS Destination_PSO_J318_5_22,
       coalesce(Destination = 'TRAPPIST-1e', false)::INTEGER AS Destination_TRAPPIST_1e
FROM manifest_test
