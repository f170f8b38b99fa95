"""DataFrame -> DataFrame operators of the retail analyses."""
