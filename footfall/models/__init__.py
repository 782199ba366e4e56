"""Machine learning jobs on the weblog: scoring, segmentation, forecasting and recommendations."""
