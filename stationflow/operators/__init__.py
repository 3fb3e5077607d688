"""DataFrame-to-DataFrame transformations, independent of the workspace's storage layout."""
