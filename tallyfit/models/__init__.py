"""Fitting, scoring, saving and interpreting formula-based models."""
