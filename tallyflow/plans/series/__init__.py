"""Jobs that load, maintain and analyse the fixed-interval time series of each meter."""
