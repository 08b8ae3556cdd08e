"""Ready-made queries. Each takes a session and a study folder (see `genetally.sources.tables`).

Queries that store or export something also take an `output_prefix`. With one, they reuse what is
complete there unless `overwrite` is set. Without one, they write to scratch space that lasts as long
as the application.

Beside each module, a `*_sql` module states the same results in DuckDB's SQL, in the most literal way.
The tests compare the two.
"""
