"""Load balancing and fault tolerance utilities for jobs on large clusters."""
