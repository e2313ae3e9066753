-- with staging/clean_imports
SELECT * FROM clean_imports
