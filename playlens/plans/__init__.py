"""Entry points that read the inputs, run operators and write result tables."""
