"""Models trained on sales data: segmentation, forecasting, churn and recommendations."""
