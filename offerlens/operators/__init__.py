"""DataFrame -> DataFrame operators of the offer engine."""
