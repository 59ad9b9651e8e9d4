-- Compaction changes no row.
SELECT * FROM $adopted_rows
