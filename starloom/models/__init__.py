"""Statistical models that are trained on warehouse data and scored as plain column expressions."""
