"""Model training and batch scoring on the registry."""
