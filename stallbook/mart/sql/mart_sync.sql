-- Updating a mart from the export that it was built from changes nothing.
-- with mart/mart_row_counts
SELECT * FROM mart_row_counts
