"""Composite jobs: verification, products, skill reports and replica loads."""
