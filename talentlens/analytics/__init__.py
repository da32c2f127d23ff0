"""Deeper studies of demand, pay, employers, the offer feed and the alias dictionary."""
