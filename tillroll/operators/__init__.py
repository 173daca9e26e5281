"""DataFrame -> DataFrame operators over order lines."""
