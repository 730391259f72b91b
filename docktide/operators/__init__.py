"""DataFrame transformations over any number of networks and runs. They never modify stored data."""
