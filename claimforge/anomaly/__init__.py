"""Unsupervised anomaly detection for claims and drug events using a distributed isolation forest."""
