SELECT *, sent_at::DATE AS sent_date FROM ad_conversion_log
