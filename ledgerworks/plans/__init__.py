"""Jobs and reports, each a DataFrame plan over the warehouse inputs."""
