"""Skew-resistant DataFrame operators shared across pipeline layers."""
