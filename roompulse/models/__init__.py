"""Forecasting, prediction and segmentation models trained on crawl data."""
