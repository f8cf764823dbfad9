"""Model fitting and scoring. All data passes run on Spark; only parameters are collected."""
