-- Both manifests by name with a split tag.
SELECT *, 'train' AS split FROM manifest_train
UNION ALL
SELECT *, NULL::BOOLEAN AS Transported, 'test' AS split FROM manifest_test
