"""DataFrame -> DataFrame operators that make up the jobs."""
