-- uses: restaurant_grade_card
-- For a plain lower-case phrase of one word; DuckDB strips the accents of every script it knows.
SELECT * FROM restaurant_grade_card WHERE contains(lower(strip_accents(regexp_replace(dba, '[''’.]', '', 'g'))), 'cafe')
