"""DataFrame transformations for the page-creation data model, shared by batch and streaming jobs."""
