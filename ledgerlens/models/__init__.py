"""Machine learning counterparts of the fixed fraud, VIP and inactivity rules."""
