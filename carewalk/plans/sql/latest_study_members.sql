-- uses: latest_enrollment
SELECT *, 2024 AS study_year, row_number() OVER () AS source_row FROM latest_enrollment
