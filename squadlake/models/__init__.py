"""Valuation, position, forecasting, similarity and anomaly models trained on the Silver history."""
