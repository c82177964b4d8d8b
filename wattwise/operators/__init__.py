"""DataFrame operators: readings, validity intervals, the master table and roll-ups."""
