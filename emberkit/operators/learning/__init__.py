"""Dataset splitting, feature encoding, model fitting and evaluation."""
