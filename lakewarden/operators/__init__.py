"""DataFrame-to-DataFrame transformations. Operators do not depend on storage paths or read tables."""
