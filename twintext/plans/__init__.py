"""End-to-end jobs that produce cross-validated models, score files and metrics from pairs."""
