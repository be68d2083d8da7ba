-- The stores after one run into an empty folder.
SELECT unnest(['snapshot', 'history']) AS store, * FROM {{build_features}}
