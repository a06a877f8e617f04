"""Shared test utilities: synthetic data, reference implementations and result assertions."""
