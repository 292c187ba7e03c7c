"""obslake: Spark jobs that turn keyed, timestamped JSON observations into clean, labelled tables.

The package is organised by what a module does:

- ``obslake.functions``: column expressions (time keys, name cleaning, labels, redaction, distances).
- ``obslake.operators``: ``DataFrame -> DataFrame`` steps (parse, flatten, de-duplicate, neighbours in a
  time series, episodes, lookups of a poll log).
- ``obslake.sources``: reading the tables, landing and compacting payloads, polling a provider.
- ``obslake.plans``: the jobs themselves, each a function of ``(spark, tables_dir)``.
- ``obslake.streaming``: the same jobs kept current from a stream of landings.
- ``obslake.weather``: the weather preset (payload schema, silver and gold columns).
"""

__version__ = "0.1.0"
