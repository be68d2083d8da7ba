SELECT record_id, target_table, status, bad_fields FROM {{checked_records}}
