"""DataFrame -> DataFrame operators of the cleaning, producer and consumer jobs."""
