"""Models trained on the sightings: forecasting, prediction, clustering and anomaly detection."""
