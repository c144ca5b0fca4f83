"""Regression models of the OEE factors and planned busy time, on Spark ML."""
