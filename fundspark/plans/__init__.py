"""Jobs that read inputs, chain operators and publish the results."""
