SELECT * FROM $frames
