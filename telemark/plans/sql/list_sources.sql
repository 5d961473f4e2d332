SELECT DISTINCT source FROM images ORDER BY source
