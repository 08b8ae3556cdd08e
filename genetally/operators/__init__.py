"""DataFrame transformations, from annotated variants and calls to gene-level results."""
