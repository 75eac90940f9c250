"""Machine learning jobs on the accepted entries: imputation, forecasting and anomaly detection."""
