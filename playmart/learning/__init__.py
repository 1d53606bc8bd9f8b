"""Listening models: recommendations, latent factors, segmentation, propensity and forecasting."""
