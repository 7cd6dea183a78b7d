"""Anomaly models trained and applied on the cluster: an isolation forest and a dense autoencoder."""
