"""Training, storing and applying the price-direction models."""
