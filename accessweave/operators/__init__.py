"""DataFrame operators: graph edges, grants, enforcement and type policies."""
