"""Operational reports on stock, purchase orders and inspections."""
