"""Machine learning models trained on the full consolidated dataset, without sampling."""
