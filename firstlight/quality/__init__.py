"""Data quality audits of the activation job's inputs and transformations."""
