"""Graph analytics on the network of transfers and shared contacts."""
