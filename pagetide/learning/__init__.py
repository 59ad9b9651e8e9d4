"""Machine learning jobs on the event log: scoring, segmentation, forecasting and recommendation."""
