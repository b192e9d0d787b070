-- uses: data_quality_report
SELECT row_number() OVER (ORDER BY status, issue_count DESC, table_name, check_name) AS place, *
FROM data_quality_report
QUALIFY place <= 25
