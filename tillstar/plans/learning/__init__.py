"""Models trained on the star schema: segmentation, demand, forecasting and recommendations."""
