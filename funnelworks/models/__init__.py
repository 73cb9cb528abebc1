"""Scoring, segmentation, recommendation and forecasting models, trained on history and evaluated on later data."""
