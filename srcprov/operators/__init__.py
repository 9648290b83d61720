"""DataFrame -> DataFrame building blocks of the four jobs."""
