"""Fulfilment reports on the orders that reached the warehouse."""
