"""DataFrame transformations that jobs compose into pipelines."""
