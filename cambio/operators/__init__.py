"""Table operators: data quality, ledger, histories, admission, matching, settlement."""
