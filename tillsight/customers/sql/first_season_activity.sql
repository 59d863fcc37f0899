SELECT * EXCLUDE (family_segment, omni_segment) FROM valid_accounts
