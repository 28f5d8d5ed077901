"""Per-feature explanations of predictions."""
