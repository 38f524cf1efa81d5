"""DataFrame-to-DataFrame transformations, independent of storage paths.

By convention, `raw` arguments have the raw table schema, `trips` the clean table schema and
`zones` the zone lookup schema.
"""
