"""Training and inference jobs for binding models."""
