"""DataFrame-to-DataFrame operators; each works in batch and in streaming
unless its docstring says otherwise."""
