"""Training-corpus operators: quality rules, near-duplicates, decontamination, mixing, sharding and more.

Nothing outside this package depends on it.  Every operator takes a DataFrame of
documents (or pages, conversations) and keeps whole rows and whole texts.
"""
