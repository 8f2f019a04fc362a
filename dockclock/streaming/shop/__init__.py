"""Streaming jobs that consume the web shop's customer, order and payment topics."""
