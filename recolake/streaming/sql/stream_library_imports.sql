-- uses: import_library_ratings
SELECT * FROM import_library_ratings
