-- uses: column_report
SELECT * FROM column_report WHERE layer = 'fact'
