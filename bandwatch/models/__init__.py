"""Baseline, calibration and prediction models trained on stored readings."""
