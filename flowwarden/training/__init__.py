"""Fitting, comparing, tuning and releasing MLlib attack detectors."""
