"""Modelling jobs: estimation, segmentation, recommendation and forecasting."""
