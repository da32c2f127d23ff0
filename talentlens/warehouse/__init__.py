"""Warehouse tables: storage layout, transactions and constraints."""
