"""Models trained on warehouse data: forecasting, segmentation, recommendation and bot detection."""
