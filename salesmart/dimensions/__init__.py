"""The seven conformed dimensions: definitions, lookups and loaders."""
