"""Synthetic data and simple, unoptimized reference implementations for testing the library."""
