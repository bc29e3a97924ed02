"""Jobs that train models on submissions to repair or rank records where fixed rules are not enough."""
