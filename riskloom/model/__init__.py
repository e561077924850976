"""Cross-validated gradient-boosted trees on MLlib."""
