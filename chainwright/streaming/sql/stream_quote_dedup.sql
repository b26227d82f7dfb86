SELECT DISTINCT * FROM option_quotes
