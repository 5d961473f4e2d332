"""DataFrame-to-DataFrame operators for dwell, energy and camera-archive analysis."""
