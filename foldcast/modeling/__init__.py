"""Random forest training from a model spec: feature matrix, splits, preprocessing and tuning."""
