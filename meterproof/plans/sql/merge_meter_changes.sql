SELECT mtr_number, record_status, mtr_installed_date, mtr_entry_type, change_id FROM merged_registry
