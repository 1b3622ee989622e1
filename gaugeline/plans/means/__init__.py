"""Jobs that compute, publish and update yearly means per location."""
