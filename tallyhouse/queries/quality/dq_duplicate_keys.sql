-- uses: data_quality_report
SELECT * FROM data_quality_report WHERE check_name = 'duplicate_key_check'
