-- uses: data_quality_report
SELECT * FROM data_quality_report WHERE starts_with(check_name, 'invalid_or_missing_date:')
