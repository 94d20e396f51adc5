-- Completions of the two in-scope areas, case and trailing blanks ignored.
SELECT * FROM completions WHERE lower(rtrim(AREA_NAME)) IN ('kenai - ken', 'cook inlet offshore - cio')
