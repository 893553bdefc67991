"""Graph jobs over contracts, devices, users and keywords."""
