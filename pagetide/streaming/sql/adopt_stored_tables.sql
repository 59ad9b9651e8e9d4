SELECT * FROM $adopted_rows
