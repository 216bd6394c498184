"""Operators from detections to features, clusters, checks and reports."""
