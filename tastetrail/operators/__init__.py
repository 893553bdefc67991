"""DataFrame-to-DataFrame transformations.

Operators take no file paths. Most are lazy; those that reuse an expensive result checkpoint it
eagerly.
"""
