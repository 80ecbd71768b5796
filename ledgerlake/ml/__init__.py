"""Models: random-cut-forest anomaly scoring and implicit-feedback recommendations."""
