"""Build the catalog from search results and downloaded sources, and compute source code statistics."""
