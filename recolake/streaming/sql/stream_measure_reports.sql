-- uses: average_measure_reports
SELECT * FROM average_measure_reports
