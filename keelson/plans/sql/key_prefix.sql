-- Travel-group id: the text before the first underscore.
SELECT PassengerId, split_part(PassengerId, '_', 1) AS Group_ID FROM manifest_train
