"""Cross-validation that can fit or score on a chosen subset of the rows."""
