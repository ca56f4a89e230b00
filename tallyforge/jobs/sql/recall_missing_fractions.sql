SELECT avg((COLUMNS('.*') IS NULL)::INTEGER) AS "\0_missing" FROM recalls
