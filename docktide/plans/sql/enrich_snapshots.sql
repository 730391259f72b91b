SELECT * FROM enriched_rows
