"""Graph algorithms for commit ancestry traversal and author identity resolution."""
