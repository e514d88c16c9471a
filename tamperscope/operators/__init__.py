"""DataFrame -> DataFrame building blocks of the monitor."""
