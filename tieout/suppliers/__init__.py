"""Supplier and counterparty analysis across businesses: names, entity resolution and compliance."""
