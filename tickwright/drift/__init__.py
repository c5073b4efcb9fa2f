"""Two-sample tests for detecting drift between training and production data."""
