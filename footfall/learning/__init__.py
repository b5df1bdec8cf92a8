"""Models trained on request data: abuse scoring, segmentation, recommendations and forecasting."""
