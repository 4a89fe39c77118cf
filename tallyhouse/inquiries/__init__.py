"""Ad hoc queries and maintenance tasks on a data directory, each a single step of the kind used in the jobs."""
