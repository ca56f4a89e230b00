"""Classification, clustering, calibration and model evaluation."""
