"""Models trained on purchase data: segmentation, scoring, forecasting and recommendations."""
