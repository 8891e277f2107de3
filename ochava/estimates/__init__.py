"""Fast approximate aggregates with known error bounds, for interactive use and large inputs."""
