"""DataFrame operators: running ratios, timed gates, watermarks and replicas."""
