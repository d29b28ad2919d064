"""Models trained on the snapshots: imputation, forecasting, clustering and anomaly detection."""
