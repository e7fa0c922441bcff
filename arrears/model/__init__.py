"""Training, validation and persistence of credit default models."""
