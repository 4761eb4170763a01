-- An existing ledger stays as it is: it existed, can be used, and keeps its rows.
SELECT true AS existed, true AS available, COUNT(*) AS row_count FROM ad_conversion_log
