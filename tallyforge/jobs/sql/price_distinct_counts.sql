SELECT count(DISTINCT COLUMNS(*)) FROM prices
