"""DataFrame transformations, independent of storage paths. Many also support streaming input."""
