"""Fitting, saving, applying and explaining the congestion models."""
