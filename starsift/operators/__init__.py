"""DataFrame transformations.

Most are lazy. Those that reuse or iterate over an intermediate result eagerly materialize it to a
scratch table; see ``starsift.sources.scratch``.
"""
