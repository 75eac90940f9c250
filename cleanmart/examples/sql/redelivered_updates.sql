SELECT update_id AS unique_field, deliveries AS n_records FROM judged_updates WHERE deliveries > 1
