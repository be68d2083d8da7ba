-- A weekly history that has caught up is the whole backfill, whichever weeks it had before.
SELECT * FROM {{feature_backfill}}
