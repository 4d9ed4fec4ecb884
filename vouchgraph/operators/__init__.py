"""DataFrame -> DataFrame operators over the confirmation graph."""
