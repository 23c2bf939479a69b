"""Pipeline steps of the activation job, and the jobs that maintain its tables."""
