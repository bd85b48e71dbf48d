"""DataFrame -> DataFrame steps of the service."""
